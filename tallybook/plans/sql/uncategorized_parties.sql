{feed_ledger}
SELECT account_id, payment_party, count(*) AS rows, CAST(sum(amount) AS DECIMAL(18,2)) AS total,
       min(date) AS first_date, max(date) AS last_date
FROM ledger WHERE category IN ('Unknown Income', 'Unknown Payment')
GROUP BY account_id, payment_party
