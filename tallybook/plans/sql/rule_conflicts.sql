{feed_ledger},
hits AS (
    SELECT v0.row_id, v0.rule_set_id, v0.position, rules.category FROM v0 JOIN rules USING (rule_set_id, position) WHERE v0.v
),
winners AS (SELECT row_id, min(position) AS position, arg_min(category, position) AS category FROM hits GROUP BY row_id)
SELECT h.rule_set_id, w.position, w.category, h.position AS lost_position, h.category AS lost_category,
       count(*) AS rows, CAST(sum(l.amount) AS DECIMAL(18,2)) AS total
FROM hits h JOIN winners w USING (row_id) JOIN latest l ON l.posting_id = h.row_id
WHERE h.category <> w.category
GROUP BY ALL
