{feed_ledger}
SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, category, CAST(sum(-amount) AS DECIMAL(18,2)) AS spend
FROM ledger WHERE category <> 'Savings' AND amount < 0 GROUP BY ALL
