{feed_ledger}
SELECT account_id, posting_id, date, payment_party, amount, description, category
FROM ledger WHERE contains(payment_party, 'Market') AND amount <= -50.00 AND date >= DATE '2023-01-01'
