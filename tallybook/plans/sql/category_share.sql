{feed_ledger},
spend AS (SELECT account_id, category, CAST(abs(sum(amount)) AS DECIMAL(18,2)) AS spend FROM ledger WHERE amount < 0 GROUP BY ALL)
SELECT account_id, category,
       100.0 * CAST(spend AS DOUBLE) / sum(CAST(spend AS DOUBLE)) OVER (PARTITION BY account_id) AS share
FROM spend
