-- Each invoice's highest revision flagged last, once.
SELECT * FROM invoice_revisions
WHERE is_last_entity_revision
QUALIFY row_number() OVER (PARTITION BY account_id, invoice_id ORDER BY entity_revision DESC) = 1
