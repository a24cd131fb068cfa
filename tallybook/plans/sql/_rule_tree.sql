-- CTEs `rules`, `valid_rules`, `nodes`, `leaf_words`: each category rule's
-- JSON tree flattened into operator and field nodes (depth 0 to 4), with
-- rules that are invalid anywhere in their tree left out.
rules AS (
    SELECT rule_set_id, position, any_value(category) AS category, any_value(rule) AS rule
    FROM category_rules GROUP BY rule_set_id, position
),
parsed_rules AS (
    SELECT rule_set_id, position, category,
           CASE WHEN json_valid(rule) AND json_type(rule::JSON) = 'OBJECT' THEN rule::JSON END AS j
    FROM rules
),
tree_walk(rule_set_id, position, key, val) AS (
    SELECT rule_set_id, position, k, j -> k
    FROM parsed_rules, unnest(json_keys(j)) AS u(k)
    WHERE j IS NOT NULL
    UNION ALL
    SELECT w.rule_set_id, w.position, k, w.val -> k
    FROM tree_walk w, unnest(json_keys(w.val)) AS u(k)
    WHERE w.key IN ('and', 'or') AND json_type(w.val) = 'OBJECT'
),
broken AS (
    SELECT DISTINCT rule_set_id, position FROM tree_walk
    WHERE key NOT IN ('payment_party', 'description', 'type_of_transfer', 'and', 'or')
       OR (key IN ('and', 'or') AND json_type(val) <> 'OBJECT')
       OR (key IN ('payment_party', 'description', 'type_of_transfer') AND (
             json_type(val) <> 'ARRAY'
             OR EXISTS (SELECT 1 FROM unnest(json_extract(val, '$[*]')) AS e(x) WHERE json_type(e.x) <> 'VARCHAR')))
    UNION
    SELECT rule_set_id, position FROM parsed_rules WHERE j IS NULL
),
valid_rules AS (
    SELECT p.* FROM parsed_rules p
    WHERE NOT EXISTS (SELECT 1 FROM broken b WHERE b.rule_set_id = p.rule_set_id AND b.position = p.position)
),
nodes(rule_set_id, position, path, parent, depth, kind, name, val) AS (
    SELECT rule_set_id, position, '0', NULL::VARCHAR, 0,
           CASE WHEN list_contains(json_keys(j), 'and') THEN 'and' ELSE 'or' END, NULL::VARCHAR,
           CASE WHEN list_contains(json_keys(j), 'and') THEN j -> 'and'
                WHEN list_contains(json_keys(j), 'or') THEN j -> 'or' ELSE j END
    FROM valid_rules
    UNION ALL
    SELECT n.rule_set_id, n.position, n.path || '/' || k, n.path, n.depth + 1,
           CASE WHEN k IN ('and', 'or') THEN k ELSE 'field' END, k, n.val -> k
    FROM nodes n, unnest(json_keys(n.val)) AS u(k)
    WHERE n.kind IN ('and', 'or') AND n.depth < 4
),
leaf_words AS (
    SELECT rule_set_id, position, path, lower(json_extract_string(x, '$')) AS word
    FROM nodes, unnest(json_extract(val, '$[*]')) AS e(x)
    WHERE kind = 'field'
)
