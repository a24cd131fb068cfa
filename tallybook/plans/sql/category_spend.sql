{feed_ledger}
SELECT account_id, category, CAST(abs(sum(amount)) AS DECIMAL(18,2)) AS spend
FROM ledger WHERE amount < 0 GROUP BY account_id, category
