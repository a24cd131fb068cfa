WITH RECURSIVE {steps},
walk(schedule_id, account_id, k, date, first_date, step_months, step_days, last) AS (
    SELECT schedule_id, account_id, 0, first_date, first_date, step_months, step_days, coalesce(last_date, DATE '2024-12-31')
    FROM valid WHERE NOT one_off AND first_date <= coalesce(last_date, DATE '2024-12-31')
    UNION ALL
    SELECT schedule_id, account_id, k + 1,
           CAST(CAST(first_date + to_months((k + 1) * step_months) AS DATE) + to_days((k + 1) * step_days) AS DATE),
           first_date, step_months, step_days, last
    FROM walk
    WHERE CAST(CAST(first_date + to_months((k + 1) * step_months) AS DATE) + to_days((k + 1) * step_days) AS DATE) <= last
)
SELECT schedule_id, account_id, CAST(k + 1 AS INTEGER) AS n, date FROM walk
