{feed_ledger}
SELECT * FROM ledger
