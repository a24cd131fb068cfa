{feed_ledger}
SELECT account_id, posting_id, date, payment_party, CAST(-amount AS DECIMAL(18,2)) AS amount, description, category
FROM ledger WHERE category <> 'Savings' AND amount < 0
