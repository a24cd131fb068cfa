WITH RECURSIVE {steps},
asked AS (SELECT * FROM report_periods WHERE from_date <= to_date),
reach AS (SELECT account_id, max(to_date) AS reach FROM asked GROUP BY account_id),
walk(schedule_id, account_id, date, one_off, step_months, step_days, reach) AS (
    SELECT v.schedule_id, v.account_id, v.first_date, v.one_off, v.step_months, v.step_days, r.reach
    FROM valid v JOIN reach r USING (account_id) WHERE v.first_date <= r.reach
    UNION ALL
    SELECT schedule_id, account_id, CAST(CAST(date + to_months(step_months) AS DATE) + to_days(step_days) AS DATE),
           one_off, step_months, step_days, reach
    FROM walk
    WHERE NOT one_off AND CAST(CAST(date + to_months(step_months) AS DATE) + to_days(step_days) AS DATE) <= reach
)
SELECT a.period_id, w.schedule_id, w.account_id, w.date, v.amount, v.category
FROM walk w JOIN valid v USING (schedule_id) JOIN asked a ON a.account_id = w.account_id AND w.date BETWEEN a.from_date AND a.to_date
