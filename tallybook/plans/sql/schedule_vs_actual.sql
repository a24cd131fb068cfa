{feed_ledger},
{steps},
{book_period},
{expand_book},
planned AS (
    SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, category, sum(amount) AS planned, count(*) AS n
    FROM entries GROUP BY ALL
),
actual AS (
    SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, category, sum(amount) AS actual, count(*) AS n
    FROM ledger GROUP BY ALL
)
SELECT account_id, month, category,
       CAST(coalesce(p.planned, 0) AS DECIMAL(18,2)) AS planned, CAST(coalesce(a.actual, 0) AS DECIMAL(18,2)) AS actual,
       CAST(coalesce(a.actual, 0) - coalesce(p.planned, 0) AS DECIMAL(18,2)) AS difference,
       CAST(coalesce(p.n, 0) AS BIGINT) AS planned_entries, CAST(coalesce(a.n, 0) AS BIGINT) AS actual_rows
FROM planned p FULL JOIN actual a USING (account_id, month, category)
