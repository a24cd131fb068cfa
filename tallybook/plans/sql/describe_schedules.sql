WITH {steps},
texts AS (
    SELECT *, 'every ' || concat_ws(' and ',
                 CASE WHEN step_months // 12 <> 0 THEN CAST(step_months // 12 AS VARCHAR) || ' years' END,
                 CASE WHEN step_months % 12 <> 0 THEN CAST(step_months % 12 AS VARCHAR) || ' months' END,
                 CASE WHEN step_days <> 0 THEN CAST(step_days AS VARCHAR) || ' days' END) AS step
    FROM steps
)
SELECT schedule_id, account_id, payment_party, amount, description, category,
       CASE WHEN reason IS NOT NULL THEN NULL
            WHEN one_off THEN 'on ' || strftime(first_date, '%Y-%m-%d')
            WHEN last_date IS NOT NULL THEN step || ' from ' || strftime(first_date, '%Y-%m-%d') || ' to ' || strftime(last_date, '%Y-%m-%d')
            ELSE step || ' starting from ' || strftime(first_date, '%Y-%m-%d') END AS frequency
FROM texts
