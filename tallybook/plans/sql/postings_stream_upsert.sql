SELECT posting_id, account_id, booked_on, payment_party, amount, description, type_of_transfer, category, arrived_at
FROM postings QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY arrived_at DESC) = 1
