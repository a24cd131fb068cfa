-- CTE `periods`: per account, the widest [period_start, period_end) over its
-- ledger dates and valid schedules.
bounds AS (
    SELECT account_id, min(date) AS lo, max(date) AS hi FROM ledger GROUP BY account_id
    UNION ALL
    SELECT account_id, min(first_date), max(greatest(last_date, CASE WHEN one_off THEN first_date END)) FROM valid GROUP BY account_id
),
periods AS (
    SELECT account_id, min(lo) AS period_start, CAST(max(hi) + INTERVAL 1 DAY AS DATE) AS period_end
    FROM bounds GROUP BY account_id
)
