SELECT account_id, job_id, entity_revision, job_title, last_job_event_ts
FROM job_revisions
WHERE regexp_matches(
        lower(concat(job_description, ' ', job_title)),
        'leak|flood|urgent|asap|broken|no hot water|safety|emergency|burst|damage|dangerous')
  AND last_job_event_ts < job_created_timestamp + INTERVAL 14 DAYS
  AND regexp_replace(lower(coalesce(status, '')), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
      NOT IN ('done', 'completed', 'cancelled', 'canceled', 'invoiced')
QUALIFY row_number() OVER (PARTITION BY account_id, job_id ORDER BY entity_revision) = 1
