{feed_ledger}
SELECT account_id, posting_id, CAST(date_trunc('month', date) AS DATE) AS month, category,
       CASE WHEN category = 'Savings' THEN 'internal' WHEN amount < 0 THEN 'payment' ELSE 'income' END AS kind,
       CAST(CASE WHEN category = 'Savings' THEN amount WHEN amount < 0 THEN -amount ELSE amount END AS DECIMAL(18,2)) AS value,
       strftime(date, '%d.%m.%Y') || '<br>' || substr(payment_party, 1, 40) AS label
FROM ledger WHERE category = 'Savings' OR amount <> 0
