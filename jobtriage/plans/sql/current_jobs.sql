-- Each job's highest revision flagged last, once.
SELECT * FROM job_revisions
WHERE is_last_entity_revision
QUALIFY row_number() OVER (PARTITION BY account_id, job_id ORDER BY entity_revision DESC) = 1
