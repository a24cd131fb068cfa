{feed_ledger},
{steps},
{full_period}
SELECT * FROM periods
