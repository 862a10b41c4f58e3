WITH revisions AS (
  SELECT DISTINCT account_id, job_id, entity_revision, last_job_event_ts,
         regexp_replace(lower(coalesce(status, '')), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
           AS status_clean
  FROM job_revisions
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, job_id ORDER BY entity_revision)
          - row_number() OVER (PARTITION BY account_id, job_id, status_clean ORDER BY entity_revision)
            AS island
  FROM revisions
), runs AS (
  SELECT account_id, job_id, min(entity_revision) AS first_revision,
         max(entity_revision) AS last_revision, status_clean,
         first(last_job_event_ts ORDER BY entity_revision) AS entered_ts
  FROM numbered GROUP BY account_id, job_id, status_clean, island
)
SELECT *, lead(entered_ts) OVER job AS left_ts, lead(first_revision) OVER job IS NULL AS is_latest,
       floor(epoch(if(is_latest, TIMESTAMP '2026-03-23', left_ts) - entered_ts) / 86400)::BIGINT
         AS days_in_status
FROM runs
WINDOW job AS (PARTITION BY account_id, job_id ORDER BY first_revision)
