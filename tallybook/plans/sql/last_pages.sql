{feed_ledger},
ranked AS (
    SELECT account_id, posting_id, row_number() OVER (PARTITION BY account_id ORDER BY date, posting_id) AS position,
           count(*) OVER (PARTITION BY account_id) AS rows_held, date, amount
    FROM ledger
)
SELECT account_id, posting_id, position, (position - 1) // 20 AS page, date, amount
FROM ranked
WHERE (position - 1) // 20 = (rows_held - 1) // 20
