{feed_ledger}
SELECT account_id, posting_id, date, amount,
       CAST(sum(amount) OVER (PARTITION BY account_id ORDER BY date, posting_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS balance
FROM ledger
