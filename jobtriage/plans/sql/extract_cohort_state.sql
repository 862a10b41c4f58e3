WITH entities AS (
  SELECT 'job' AS entity_type, account_id, job_id AS own_id, job_id, entity_revision,
         last_job_event_ts AS last_event_ts
  FROM current_jobs
  UNION ALL BY NAME
  SELECT * FROM current_children
)
SELECT entity_type, account_id, own_id, job_id, entity_revision,
       account_id || '|' || own_id AS entity_key, account_id || '|' || job_id AS job_key,
       last_event_ts
FROM entities SEMI JOIN cohort_accounts USING (account_id)
