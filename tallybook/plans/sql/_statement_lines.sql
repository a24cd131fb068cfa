-- CTE `parsed`: every statement line with its parsed fields and the first
-- reject reason that applies (null when accepted).
params AS (
    SELECT profile_id, col_date, col_party, col_type, col_description, col_amount, decimal_mark,
           '^' || replace(replace(replace(replace(regexp_replace(date_format, '([^A-Za-z0-9%])', '\\\1', 'g'),
                 '%d', '(\d{1,2})'), '%m', '(\d{1,2})'), '%Y', '(\d{4})'), '%y', '(\d{2})') || '$' AS date_regex,
           instr(date_format, '%d') AS pd, instr(date_format, '%m') AS pm,
           greatest(instr(date_format, '%Y'), instr(date_format, '%y')) AS py,
           instr(date_format, '%y') > 0 AS two_digit_year
    FROM statement_profiles
),
located AS (
    SELECT l.file_id, l.line_no, l.account_id, l.cells, f.file_name, p.*,
           list_position(f.header, p.col_date) AS i_date, list_position(f.header, p.col_party) AS i_party,
           list_position(f.header, p.col_type) AS i_type, list_position(f.header, p.col_description) AS i_desc,
           list_position(f.header, p.col_amount) AS i_amount
    FROM statement_lines l JOIN statement_files f USING (file_id) JOIN params p ON p.profile_id = f.profile_id
),
cells AS (
    SELECT *,
           coalesce(i_date > len(cells) OR i_party > len(cells) OR i_type > len(cells) OR i_desc > len(cells)
                    OR i_amount > len(cells), true) AS missing,
           coalesce(cells[i_date], '') AS c_date, trim(coalesce(cells[i_amount], ''), ' ') AS c_amount
    FROM located
),
groups AS (
    SELECT *,
           regexp_matches(c_date, date_regex) AS shaped,
           regexp_extract(c_date, date_regex, 1) AS g1,
           regexp_extract(c_date, date_regex, 2) AS g2,
           regexp_extract(c_date, date_regex, 3) AS g3
    FROM cells
),
pieces AS (
    SELECT *,
           TRY_CAST([g1, g2, g3][1 + (pm < pd)::INT + (py < pd)::INT] AS INTEGER) AS d,
           TRY_CAST([g1, g2, g3][1 + (pd < pm)::INT + (py < pm)::INT] AS INTEGER) AS m,
           TRY_CAST([g1, g2, g3][1 + (pd < py)::INT + (pm < py)::INT] AS INTEGER)
             + CASE WHEN two_digit_year THEN 2000 ELSE 0 END AS y
    FROM groups
),
dated AS (
    SELECT *,
           CASE WHEN shaped AND y >= 1 AND m BETWEEN 1 AND 12 AND d >= 1
                     AND d <= day(last_day(make_date(y, m, 1))) THEN make_date(y, m, d) END AS date,
           CASE WHEN regexp_matches(c_amount, '^-?[0-9]+(' || CASE decimal_mark WHEN '.' THEN '\.' ELSE decimal_mark END || '[0-9]{1,2})?$')
                THEN TRY_CAST(replace(c_amount, decimal_mark, '.') AS DECIMAL(18,2)) END AS amount
    FROM pieces
),
parsed AS (
    SELECT file_id, line_no, account_id, file_name, date,
           cells[i_party] AS payment_party, cells[i_type] AS type_of_transfer, cells[i_desc] AS description, amount,
           CASE WHEN NOT suffix(file_name, '.csv') THEN 'file_name'
                WHEN missing THEN 'missing_cell'
                WHEN date IS NULL THEN 'bad_date'
                WHEN amount IS NULL THEN 'bad_amount' END AS reason
    FROM dated
)
