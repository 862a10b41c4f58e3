SELECT account_id, job_id, job_title, status, age_days
FROM current_state WHERE total_entity_count = 0
