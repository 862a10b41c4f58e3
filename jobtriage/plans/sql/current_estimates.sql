-- Each estimate's highest revision flagged last, once.
SELECT * FROM estimate_revisions
WHERE is_last_entity_revision
QUALIFY row_number() OVER (PARTITION BY account_id, estimate_id ORDER BY entity_revision DESC) = 1
