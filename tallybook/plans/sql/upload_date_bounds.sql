WITH {statement_lines},
per_file AS (
    SELECT file_id, count(*) AS accepted, min(date) AS first_date, max(date) AS last_date
    FROM parsed WHERE reason IS NULL GROUP BY file_id
)
SELECT f.file_id, f.account_id, CAST(coalesce(p.accepted, 0) AS BIGINT) AS accepted, p.first_date, p.last_date
FROM statement_files f LEFT JOIN per_file p USING (file_id)
WHERE suffix(f.file_name, '.csv')
