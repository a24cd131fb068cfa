WITH {statement_lines},
per_line AS (
    SELECT account_id, count(*) AS lines, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
           min(date) FILTER (WHERE reason IS NULL) AS first_date, max(date) FILTER (WHERE reason IS NULL) AS last_date
    FROM parsed GROUP BY account_id
),
kept AS (
    SELECT account_id, count(*) AS ledger_rows FROM (
        SELECT DISTINCT account_id, date, payment_party, type_of_transfer, description, amount FROM parsed WHERE reason IS NULL
    ) GROUP BY account_id
),
per_file AS (SELECT account_id, count(*) AS files FROM statement_files GROUP BY account_id)
SELECT f.account_id, CAST(f.files AS BIGINT) AS files, CAST(coalesce(l.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(l.rejected, 0) AS BIGINT) AS rejected, CAST(coalesce(k.ledger_rows, 0) AS BIGINT) AS ledger_rows,
       CAST(coalesce(l.lines, 0) - coalesce(l.rejected, 0) - coalesce(k.ledger_rows, 0) AS BIGINT) AS duplicates,
       l.first_date, l.last_date
FROM per_file f LEFT JOIN per_line l USING (account_id) LEFT JOIN kept k USING (account_id)
