{feed_ledger}
SELECT strftime(date, '%Y-%m-%d') AS "Date", payment_party AS "Payment Party", amount AS "Amount [€]", description AS "Description", category AS "Category"
FROM ledger
