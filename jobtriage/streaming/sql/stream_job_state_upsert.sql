SELECT account_id, job_id, entity_revision, job_title, job_description, status, lead_source,
       customer_id, job_created_timestamp, last_job_event_ts
FROM job_revisions
QUALIFY row_number() OVER (PARTITION BY account_id, job_id ORDER BY entity_revision DESC) = 1
