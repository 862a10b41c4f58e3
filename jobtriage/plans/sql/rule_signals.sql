SELECT account_id, job_id, status_clean, age_days, idle_days, work_done, is_demo,
       total_entity_count > 0 AS has_engagement
FROM current_state
