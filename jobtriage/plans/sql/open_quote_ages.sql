SELECT account_id, job_id, open_quotes, warm_days, waiting_days
FROM current_state WHERE open_quotes > 0
