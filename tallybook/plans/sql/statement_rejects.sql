WITH {statement_lines}
SELECT file_id, line_no, account_id, reason FROM parsed WHERE reason IS NOT NULL
