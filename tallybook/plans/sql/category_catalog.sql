{feed_ledger},
names AS (
    SELECT a.account_id, r.category FROM accounts a JOIN category_rules r USING (rule_set_id)
    UNION SELECT account_id, category FROM ledger WHERE account_id IN (SELECT account_id FROM accounts)
    UNION SELECT account_id, 'Unknown Income' FROM accounts
    UNION SELECT account_id, 'Unknown Payment' FROM accounts
)
SELECT account_id, category, CAST(row_number() OVER (PARTITION BY account_id ORDER BY category COLLATE "binary") AS INTEGER) AS position
FROM names
