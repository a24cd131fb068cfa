WITH RECURSIVE {statement_lines},
{exports_ledger}
SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, category, CAST(sum(amount) AS DECIMAL(18,2)) AS net
FROM exports_ledger GROUP BY ALL
