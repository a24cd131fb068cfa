{feed_ledger},
used AS (SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, amount AS value FROM ledger WHERE category <> 'Savings' AND amount > 0),
totals AS (SELECT account_id, month, sum(value) AS total FROM used GROUP BY ALL),
months AS (
    SELECT account_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM totals GROUP BY account_id
)
SELECT m.account_id, m.month, CAST(coalesce(t.total, 0) AS DECIMAL(18,2)) AS total
FROM months m LEFT JOIN totals t USING (account_id, month)
