WITH {steps}
SELECT schedule_id, account_id, reason FROM steps WHERE reason IS NOT NULL
