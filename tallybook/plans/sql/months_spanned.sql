{feed_ledger},
{months}
SELECT account_id, first_date, last_date, months FROM spans
