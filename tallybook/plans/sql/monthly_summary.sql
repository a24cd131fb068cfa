{feed_ledger},
{monthly_summary}
SELECT * FROM summary
