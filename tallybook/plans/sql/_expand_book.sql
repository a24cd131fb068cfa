-- CTE `entries`: dates of each valid schedule inside its account's
-- [period_start, period_end) from `periods`, stepping from the previous date.
walk(schedule_id, account_id, date, one_off, step_months, step_days, period_end) AS (
    SELECT v.schedule_id, v.account_id, v.first_date, v.one_off, v.step_months, v.step_days, p.period_end
    FROM valid v JOIN periods p USING (account_id)
    WHERE p.period_end IS NOT NULL AND v.first_date < p.period_end AND v.first_date >= p.period_start
    UNION ALL
    SELECT schedule_id, account_id, CAST(CAST(date + to_months(step_months) AS DATE) + to_days(step_days) AS DATE),
           one_off, step_months, step_days, period_end
    FROM walk
    WHERE NOT one_off AND CAST(CAST(date + to_months(step_months) AS DATE) + to_days(step_days) AS DATE) < period_end
),
entries AS (
    SELECT w.account_id, w.schedule_id, w.date, v.payment_party, v.amount, v.description, v.category
    FROM walk w JOIN valid v USING (schedule_id)
)
