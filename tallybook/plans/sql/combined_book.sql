{feed_ledger},
{steps},
{full_period},
{expand_book}
SELECT l.account_id, 'posting' AS source, l.posting_id AS ref_id, l.date, l.payment_party, l.amount, l.description, l.category
FROM ledger l JOIN periods p USING (account_id)
WHERE l.date >= p.period_start AND (p.period_end IS NULL OR l.date < p.period_end)
UNION ALL
SELECT account_id, 'schedule', schedule_id, date, payment_party, amount, description, category FROM entries
