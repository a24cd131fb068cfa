{feed_ledger},
{months},
spend AS (SELECT account_id, category, CAST(abs(sum(amount)) AS DECIMAL(18,2)) AS spend FROM ledger WHERE amount < 0 GROUP BY ALL)
SELECT s.account_id, s.category, CASE WHEN p.months > 0 THEN CAST(s.spend AS DOUBLE) / p.months END AS average
FROM spend s JOIN spans p USING (account_id)
