-- CTEs `v0` and `first_match` over a CTE `rule_rows(row_id, rule_set_id,
-- payment_party, description, type_of_transfer)`: the value of every rule of
-- the row's rule set (bottom-up over depths) and the first matching category.
leaf_values AS (
    SELECT r.row_id, n.rule_set_id, n.position, n.path, n.parent, n.depth,
           coalesce(bool_or(contains(lower(CASE n.name WHEN 'payment_party' THEN r.payment_party
                                                       WHEN 'description' THEN r.description
                                                       ELSE r.type_of_transfer END), w.word)), false) AS v
    FROM rule_rows r
    JOIN nodes n ON n.rule_set_id = r.rule_set_id AND n.kind = 'field'
    LEFT JOIN leaf_words w ON w.rule_set_id = n.rule_set_id AND w.position = n.position AND w.path = n.path
    GROUP BY ALL
),
ops AS (
    SELECT r.row_id, n.rule_set_id, n.position, n.path, n.parent, n.depth, n.kind
    FROM rule_rows r JOIN nodes n ON n.rule_set_id = r.rule_set_id AND n.kind IN ('and', 'or')
),
v4 AS (SELECT row_id, rule_set_id, position, path, parent, v FROM leaf_values WHERE depth = 4),
v3 AS (
    SELECT row_id, rule_set_id, position, path, parent, v FROM leaf_values WHERE depth = 3
    UNION ALL
    SELECT o.row_id, o.rule_set_id, o.position, o.path, o.parent,
           CASE o.kind WHEN 'and' THEN coalesce(bool_and(c.v), true) ELSE coalesce(bool_or(c.v), false) END
    FROM ops o LEFT JOIN v4 c ON c.row_id = o.row_id AND c.rule_set_id = o.rule_set_id AND c.position = o.position AND c.parent = o.path
    WHERE o.depth = 3 GROUP BY o.row_id, o.rule_set_id, o.position, o.path, o.parent, o.kind
),
v2 AS (
    SELECT row_id, rule_set_id, position, path, parent, v FROM leaf_values WHERE depth = 2
    UNION ALL
    SELECT o.row_id, o.rule_set_id, o.position, o.path, o.parent,
           CASE o.kind WHEN 'and' THEN coalesce(bool_and(c.v), true) ELSE coalesce(bool_or(c.v), false) END
    FROM ops o LEFT JOIN v3 c ON c.row_id = o.row_id AND c.rule_set_id = o.rule_set_id AND c.position = o.position AND c.parent = o.path
    WHERE o.depth = 2 GROUP BY o.row_id, o.rule_set_id, o.position, o.path, o.parent, o.kind
),
v1 AS (
    SELECT row_id, rule_set_id, position, path, parent, v FROM leaf_values WHERE depth = 1
    UNION ALL
    SELECT o.row_id, o.rule_set_id, o.position, o.path, o.parent,
           CASE o.kind WHEN 'and' THEN coalesce(bool_and(c.v), true) ELSE coalesce(bool_or(c.v), false) END
    FROM ops o LEFT JOIN v2 c ON c.row_id = o.row_id AND c.rule_set_id = o.rule_set_id AND c.position = o.position AND c.parent = o.path
    WHERE o.depth = 1 GROUP BY o.row_id, o.rule_set_id, o.position, o.path, o.parent, o.kind
),
v0 AS (
    SELECT o.row_id, o.rule_set_id, o.position,
           CASE o.kind WHEN 'and' THEN coalesce(bool_and(c.v), true) ELSE coalesce(bool_or(c.v), false) END AS v
    FROM ops o LEFT JOIN v1 c ON c.row_id = o.row_id AND c.rule_set_id = o.rule_set_id AND c.position = o.position AND c.parent = o.path
    WHERE o.depth = 0 GROUP BY o.row_id, o.rule_set_id, o.position, o.kind
),
first_match AS (
    SELECT v0.row_id, arg_min(rules.category, v0.position) AS category
    FROM v0 JOIN rules USING (rule_set_id, position)
    WHERE v0.v GROUP BY v0.row_id
)
