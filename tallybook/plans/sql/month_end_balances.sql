{feed_ledger},
{monthly_summary}
SELECT account_id, month, closing_balance AS balance FROM summary
