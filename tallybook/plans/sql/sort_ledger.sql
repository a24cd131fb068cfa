{feed_ledger}
SELECT posting_id, account_id, date, amount,
       CAST(row_number() OVER (ORDER BY date, amount, posting_id) AS BIGINT) AS position
FROM ledger
