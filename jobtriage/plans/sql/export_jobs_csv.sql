SELECT entity_id, nullif(account_id, '') AS account_id, job_id, nullif(job_title, '') AS job_title,
       nullif(job_description, '') AS job_description, job_created_timestamp,
       nullif(lead_source, '') AS lead_source, lead_id, nullif(status, '') AS status, customer_id,
       nullif(customer_source, '') AS customer_source, last_job_event_ts,
       nullif(last_job_event_type, '') AS last_job_event_type, account_id || '|' || job_id AS job_key
FROM current_jobs
