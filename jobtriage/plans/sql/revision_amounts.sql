-- The money that each stored revision of a quote or an invoice puts at risk.
SELECT 'quote' AS entity_type, account_id, quote_id AS own_id, entity_revision, loaded_ts,
       if(lower(quote_status) IN ('sent', 'issued') AND is_approved IS NOT TRUE, total, 0) AS amount
FROM quote_revisions
UNION ALL
SELECT 'invoice', account_id, invoice_id, entity_revision, loaded_ts,
       if(lower(invoice_status) IN ('sent', 'issued', 'overdue') AND paid_timestamp IS NULL, total, 0)
FROM invoice_revisions
