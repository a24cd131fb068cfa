WITH RECURSIVE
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
    SELECT rule_set_id, position, k, j -> k FROM parsed_rules, unnest(json_keys(j)) AS u(k) WHERE j IS NOT NULL
    UNION ALL
    SELECT w.rule_set_id, w.position, k, w.val -> k
    FROM tree_walk w, unnest(json_keys(w.val)) AS u(k)
    WHERE w.key IN ('and', 'or') AND json_type(w.val) = 'OBJECT'
),
typed AS (
    SELECT *,
           key IN ('payment_party', 'description', 'type_of_transfer') AS is_field,
           json_type(val) = 'ARRAY'
             AND NOT EXISTS (SELECT 1 FROM unnest(json_extract(val, '$[*]')) AS e(x) WHERE json_type(e.x) <> 'VARCHAR') AS is_word_list
    FROM tree_walk
),
problems AS (
    SELECT rule_set_id, position, 'bad_json' AS problem FROM parsed_rules WHERE j IS NULL
    UNION SELECT rule_set_id, position, 'unknown_field' FROM typed WHERE NOT is_field AND key NOT IN ('and', 'or')
    UNION SELECT rule_set_id, position, 'not_a_list' FROM typed WHERE is_field AND NOT is_word_list
    UNION SELECT rule_set_id, position, 'not_an_object' FROM typed WHERE key IN ('and', 'or') AND json_type(val) <> 'OBJECT'
    UNION SELECT rule_set_id, position, 'never_matches' FROM typed
          WHERE (is_field AND is_word_list AND json_array_length(val) = 0)
             OR (key = 'or' AND json_type(val) = 'OBJECT' AND len(json_keys(val)) = 0)
    UNION SELECT rule_set_id, position, 'always_matches' FROM typed
          WHERE (is_field AND is_word_list AND list_contains(CAST(json_extract_string(val, '$[*]') AS VARCHAR[]), ''))
             OR (key = 'and' AND json_type(val) = 'OBJECT' AND len(json_keys(val)) = 0)
    UNION SELECT rule_set_id, position, 'hidden_sibling' FROM parsed_rules
          WHERE j IS NOT NULL AND (
                (list_contains(json_keys(j), 'and') AND len(json_keys(j)) > 1)
             OR (list_contains(json_keys(j), 'or') AND len(list_filter(json_keys(j), lambda k: k IN ('payment_party', 'description', 'type_of_transfer'))) > 0))
)
SELECT p.rule_set_id, p.position, r.category, p.problem,
       p.problem IN ('bad_json', 'unknown_field', 'not_a_list', 'not_an_object') AS invalid
FROM problems p JOIN rules r USING (rule_set_id, position)
