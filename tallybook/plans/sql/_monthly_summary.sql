-- CTE `summary`: per account and month from its first to its last month,
-- the flows of the month and the closing balance.
flows AS (
    SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month,
           sum(CASE WHEN category <> 'Savings' AND amount > 0 THEN amount ELSE 0 END) AS income,
           sum(CASE WHEN category <> 'Savings' AND amount < 0 THEN -amount ELSE 0 END) AS payments,
           sum(CASE WHEN category = 'Savings' THEN amount ELSE 0 END) AS internal,
           sum(amount) AS net, count(*) AS rows
    FROM ledger GROUP BY ALL
),
months AS (
    SELECT account_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM flows GROUP BY account_id
),
summary AS (
    SELECT m.account_id, m.month,
           CAST(coalesce(f.income, 0) AS DECIMAL(18,2)) AS income, CAST(coalesce(f.payments, 0) AS DECIMAL(18,2)) AS payments,
           CAST(coalesce(f.internal, 0) AS DECIMAL(18,2)) AS internal, CAST(coalesce(f.net, 0) AS DECIMAL(18,2)) AS net,
           CAST(coalesce(f.rows, 0) AS BIGINT) AS rows,
           CAST(sum(coalesce(f.net, 0)) OVER (PARTITION BY m.account_id ORDER BY m.month) AS DECIMAL(18,2)) AS closing_balance
    FROM months m LEFT JOIN flows f USING (account_id, month)
)
