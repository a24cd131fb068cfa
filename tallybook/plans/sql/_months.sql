-- CTE `spans`: per account, first and last date and the whole months between
-- them (calendar-month difference, one less when the shifted start passes
-- the end, one more when over 15 days remain).
spans AS (
    SELECT account_id, lo AS first_date, hi AS last_date,
           CAST(m + CASE WHEN date_diff('day', CAST(lo + to_months(m) AS DATE), hi) > 15 THEN 1 ELSE 0 END AS INTEGER) AS months
    FROM (
        SELECT account_id, lo, hi,
               raw - CASE WHEN CAST(lo + to_months(raw) AS DATE) > hi THEN 1 ELSE 0 END AS m
        FROM (
            SELECT account_id, min(date) AS lo, max(date) AS hi,
                   (year(max(date)) - year(min(date))) * 12 + month(max(date)) - month(min(date)) AS raw
            FROM ledger GROUP BY account_id
        )
    )
)
