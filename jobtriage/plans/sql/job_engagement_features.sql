SELECT account_id, job_id, coalesce(COLUMNS('^fe_.*'), 0),
       (fe_total_action_count IS NOT NULL)::INT AS fe_has_any_action
FROM current_jobs LEFT JOIN account_engagement USING (account_id)
