SELECT posting_id, CAST(row_number() OVER w AS INTEGER) AS version, account_id, booked_on, payment_party, amount, description,
       type_of_transfer, category, arrived_at AS valid_from, lead(arrived_at) OVER w AS valid_to
FROM (SELECT DISTINCT * FROM postings)
WINDOW w AS (PARTITION BY posting_id ORDER BY arrived_at)
