{feed_ledger},
matched AS (SELECT rule_set_id, position, count(*) AS n FROM v0 WHERE v GROUP BY ALL),
winners AS (
    SELECT rule_set_id, position, count(*) AS n FROM (
        SELECT row_id, rule_set_id, min(position) AS position FROM v0 WHERE v GROUP BY row_id, rule_set_id
    ) GROUP BY ALL
)
SELECT r.rule_set_id, r.position, r.category, CAST(coalesce(m.n, 0) AS BIGINT) AS matched, CAST(coalesce(w.n, 0) AS BIGINT) AS won
FROM rules r
LEFT JOIN matched m USING (rule_set_id, position)
LEFT JOIN winners w USING (rule_set_id, position)
