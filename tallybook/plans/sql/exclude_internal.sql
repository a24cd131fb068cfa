{feed_ledger}
SELECT account_id, posting_id, date, payment_party, amount, description, category FROM ledger WHERE category <> 'Savings'
