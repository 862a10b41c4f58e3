WITH built AS (
  SELECT *, max(entity_revision) FILTER (loaded_ts < TIMESTAMP '2026-03-09')
              OVER (PARTITION BY account_id, quote_id) AS built_at
  FROM quote_revisions
)
SELECT account_id, quote_id, job_id, entity_revision, quote_status, is_approved, is_deleted, total,
       issued_timestamp, last_quote_event_ts,
       CASE WHEN built_at IS NULL THEN 'inserted' WHEN entity_revision > built_at THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM built
QUALIFY row_number() OVER (PARTITION BY account_id, quote_id ORDER BY entity_revision DESC) = 1
