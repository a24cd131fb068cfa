-- CTEs ending in `exports_ledger`: the distinct accepted export rows of
-- `parsed`, categorised by the first matching rule of the account's rule set.
distinct_rows AS (
    SELECT DISTINCT account_id, date, payment_party, type_of_transfer, description, amount FROM parsed WHERE reason IS NULL
),
numbered AS (SELECT row_number() OVER () AS row_id, d.* FROM distinct_rows d),
rule_rows AS (
    SELECT n.row_id, a.rule_set_id, n.payment_party, n.description, n.type_of_transfer
    FROM numbered n LEFT JOIN accounts a USING (account_id)
),
{rule_tree},
{rule_match},
exports_ledger AS (
    SELECT n.account_id, n.date, n.payment_party, n.type_of_transfer, n.description, n.amount,
           coalesce(f.category, CASE WHEN n.amount > 0 THEN 'Unknown Income' ELSE 'Unknown Payment' END) AS category
    FROM numbered n LEFT JOIN first_match f USING (row_id)
)
