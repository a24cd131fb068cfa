{feed_ledger},
inside AS (
    SELECT p.period_id, l.amount, l.category
    FROM report_periods p JOIN ledger l ON l.account_id = p.account_id AND l.date BETWEEN p.from_date AND p.to_date
),
sums AS (
    SELECT period_id, count(*) AS rows,
           sum(CASE WHEN category <> 'Savings' AND amount > 0 THEN amount ELSE 0 END) AS income,
           sum(CASE WHEN category <> 'Savings' AND amount < 0 THEN -amount ELSE 0 END) AS payments,
           sum(CASE WHEN category = 'Savings' THEN amount ELSE 0 END) AS internal,
           sum(amount) AS net
    FROM inside GROUP BY period_id
)
SELECT p.period_id, p.account_id, CAST(coalesce(s.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(s.income, 0) AS DECIMAL(18,2)) AS income, CAST(coalesce(s.payments, 0) AS DECIMAL(18,2)) AS payments,
       CAST(coalesce(s.internal, 0) AS DECIMAL(18,2)) AS internal, CAST(coalesce(s.net, 0) AS DECIMAL(18,2)) AS net
FROM report_periods p LEFT JOIN sums s USING (period_id)
