-- CTEs ending in `ledger`: the categorised bank feed, one row per current posting.
-- Rule trees are read from their JSON and evaluated bottom-up over depths
-- 0 to 4: a field matches when a keyword, lower-cased, is a substring of
-- the lower-cased text; 'and' needs all entries (empty: true), 'or' one
-- (empty: false); at the top an 'and' key decides alone, else an 'or' key,
-- else the fields are ORed; a rule invalid anywhere never matches.
WITH RECURSIVE
latest AS (
    SELECT * FROM postings
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY arrived_at DESC) = 1
),
{rule_tree},
rows AS (
    SELECT l.posting_id, l.account_id, l.booked_on, coalesce(l.payment_party, '') AS payment_party, l.amount,
           coalesce(l.description, '') AS description, l.type_of_transfer, l.category AS bank_category, a.rule_set_id
    FROM latest l LEFT JOIN accounts a ON a.account_id = l.account_id
),
rule_rows AS (
    SELECT posting_id AS row_id, rule_set_id, payment_party, description, coalesce(type_of_transfer, '') AS type_of_transfer FROM rows
),
{rule_match},
ledger AS (
SELECT r.account_id, r.posting_id, r.booked_on AS date, r.payment_party, CAST(r.amount AS DECIMAL(18,2)) AS amount,
       r.description, r.type_of_transfer,
       coalesce(r.bank_category, f.category, CASE WHEN r.amount > 0 THEN 'Unknown Income' ELSE 'Unknown Payment' END) AS category
FROM rows r LEFT JOIN first_match f ON f.row_id = r.posting_id
)
