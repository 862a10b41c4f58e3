SELECT account_id, job_id, 'job' AS entity_type, last_job_event_ts AS last_event_ts
FROM current_jobs
UNION ALL
SELECT account_id, job_id, entity_type, max(last_event_ts)
FROM current_children SEMI JOIN current_jobs USING (account_id, job_id)
GROUP BY ALL
