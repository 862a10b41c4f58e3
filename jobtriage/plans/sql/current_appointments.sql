-- Each appointment's highest revision flagged last, once.
SELECT * FROM appointment_revisions
WHERE is_last_entity_revision
QUALIFY row_number() OVER (PARTITION BY account_id, appointment_id ORDER BY entity_revision DESC) = 1
