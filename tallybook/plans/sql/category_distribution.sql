{feed_ledger},
nets AS (
    SELECT account_id, category, date_trunc('month', date) AS month, CAST(sum(amount) AS DOUBLE) AS net
    FROM ledger GROUP BY ALL
),
arrays AS (SELECT account_id, category, list_sort(list(net)) AS v, count(*) AS n FROM nets GROUP BY ALL),
positions AS (
    SELECT *, greatest(least(0.25 * n - 0.5, n - 1), 0) AS p1, greatest(least(0.5 * n - 0.5, n - 1), 0) AS p2,
              greatest(least(0.75 * n - 0.5, n - 1), 0) AS p3
    FROM arrays
),
quartiles AS (
    SELECT account_id, category, v, n,
           v[CAST(floor(p1) AS INT) + 1] + (p1 - floor(p1)) * (v[CAST(ceil(p1) AS INT) + 1] - v[CAST(floor(p1) AS INT) + 1]) AS q1,
           v[CAST(floor(p2) AS INT) + 1] + (p2 - floor(p2)) * (v[CAST(ceil(p2) AS INT) + 1] - v[CAST(floor(p2) AS INT) + 1]) AS median,
           v[CAST(floor(p3) AS INT) + 1] + (p3 - floor(p3)) * (v[CAST(ceil(p3) AS INT) + 1] - v[CAST(floor(p3) AS INT) + 1]) AS q3
    FROM positions
),
whiskers AS (
    SELECT *,
           list_min(list_filter(v, lambda x: x >= q1 - 1.5 * (q3 - q1))) AS lower_whisker,
           list_max(list_filter(v, lambda x: x <= q3 + 1.5 * (q3 - q1))) AS upper_whisker
    FROM quartiles
)
SELECT account_id, category, CAST(n AS INTEGER) AS months, v[1] AS min, q1, median, q3, v[-1] AS max,
       lower_whisker, upper_whisker,
       CAST(len(list_filter(v, lambda x: x < lower_whisker OR x > upper_whisker)) AS INTEGER) AS outliers
FROM whiskers
