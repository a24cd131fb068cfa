WITH latest AS (
    SELECT * FROM postings QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY arrived_at DESC) = 1
)
SELECT account_id, posting_id FROM latest
WHERE contains(lower(coalesce(payment_party, '')), 'market') OR contains(lower(coalesce(payment_party, '')), 'grocer')
   OR contains(lower(coalesce(description, '')), 'veg box')
