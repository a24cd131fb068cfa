-- CTE `periods`: per account, [period_start, period_end) of its valid schedules.
periods AS (
    SELECT account_id, min(first_date) AS period_start,
           CAST(max(greatest(last_date, CASE WHEN one_off THEN first_date END)) + INTERVAL 1 DAY AS DATE) AS period_end
    FROM valid GROUP BY account_id
)
