-- CTE `steps`: every schedule with its step in months and days, whether it
-- is a one-off, and the reason it is rejected (null when valid).
steps AS (
    SELECT s.*,
           CASE WHEN preset IS NOT NULL THEN CASE preset WHEN 'monthly' THEN 1 WHEN 'four_monthly' THEN 4 WHEN 'yearly' THEN 12 END
                ELSE 12 * coalesce(interval_years, 0) + coalesce(interval_months, 0) END AS step_months,
           CASE WHEN preset IS NOT NULL THEN 0 ELSE coalesce(interval_days, 0) END AS step_days,
           preset IS NULL AND interval_years IS NULL AND interval_months IS NULL AND interval_days IS NULL AS one_off,
           CASE WHEN preset IS NOT NULL AND preset NOT IN ('monthly', 'four_monthly', 'yearly') THEN 'unknown_preset'
                WHEN coalesce(interval_years, 0) < 0 OR coalesce(interval_months, 0) < 0 OR coalesce(interval_days, 0) < 0 THEN 'negative_interval'
                WHEN preset IS NULL AND (interval_years IS NOT NULL OR interval_months IS NOT NULL OR interval_days IS NOT NULL)
                     AND 12 * coalesce(interval_years, 0) + coalesce(interval_months, 0) = 0 AND coalesce(interval_days, 0) = 0
                THEN 'zero_interval' END AS reason
    FROM schedules s
),
valid AS (SELECT * FROM steps WHERE reason IS NULL)
