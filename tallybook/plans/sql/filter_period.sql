{feed_ledger}
SELECT p.period_id, l.posting_id, l.account_id, l.date, l.amount, l.category
FROM report_periods p JOIN ledger l ON l.account_id = p.account_id AND l.date BETWEEN p.from_date AND p.to_date
