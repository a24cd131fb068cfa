WITH RECURSIVE {steps},
walk(schedule_id, account_id, n, date, step_months, step_days, last) AS (
    SELECT schedule_id, account_id, 1, first_date, step_months, step_days, coalesce(last_date, DATE '2024-12-31')
    FROM valid WHERE NOT one_off AND first_date <= coalesce(last_date, DATE '2024-12-31')
    UNION ALL
    SELECT schedule_id, account_id, n + 1,
           CAST(CAST(date + to_months(step_months) AS DATE) + to_days(step_days) AS DATE), step_months, step_days, last
    FROM walk
    WHERE CAST(CAST(date + to_months(step_months) AS DATE) + to_days(step_days) AS DATE) <= last
)
SELECT schedule_id, account_id, CAST(n AS INTEGER) AS n, date FROM walk
