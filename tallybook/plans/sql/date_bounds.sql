{feed_ledger}
SELECT account_id, min(date) AS first_date, max(date) AS last_date, count(*) AS rows FROM ledger GROUP BY account_id
