-- Each quote's highest revision flagged last, once.
SELECT * FROM quote_revisions
WHERE is_last_entity_revision
QUALIFY row_number() OVER (PARTITION BY account_id, quote_id ORDER BY entity_revision DESC) = 1
