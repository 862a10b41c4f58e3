-- The keys and flags of every stored row of the five logs.
SELECT 'job' AS entity_type, account_id, job_id AS own_id, entity_revision, is_last_entity_revision
FROM job_revisions
UNION ALL
SELECT 'quote', account_id, quote_id, entity_revision, is_last_entity_revision
FROM quote_revisions
UNION ALL
SELECT 'invoice', account_id, invoice_id, entity_revision, is_last_entity_revision
FROM invoice_revisions
UNION ALL
SELECT 'appointment', account_id, appointment_id, entity_revision, is_last_entity_revision
FROM appointment_revisions
UNION ALL
SELECT 'estimate', account_id, estimate_id, entity_revision, is_last_entity_revision
FROM estimate_revisions
