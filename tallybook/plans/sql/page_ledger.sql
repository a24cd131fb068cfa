{feed_ledger},
ranked AS (
    SELECT account_id, posting_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY date, posting_id) AS INTEGER) AS position,
           date, amount
    FROM ledger
)
SELECT * FROM ranked WHERE position <= 20
