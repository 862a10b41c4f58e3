-- The current rows of all four kinds of children.
SELECT 'quote' AS entity_type, account_id, quote_id AS own_id, job_id, entity_revision,
       last_quote_event_ts AS last_event_ts, job_is_demo, total AS amount
FROM current_quotes
UNION ALL
SELECT 'invoice', account_id, invoice_id, job_id, entity_revision, last_invoice_event_ts, NULL, total
FROM current_invoices
UNION ALL
SELECT 'appointment', account_id, appointment_id, job_id, entity_revision,
       last_appt_event_ts, job_is_demo, NULL
FROM current_appointments
UNION ALL
SELECT 'estimate', account_id, estimate_id, job_id, entity_revision,
       last_estimate_event_ts, job_is_demo, cost
FROM current_estimates
