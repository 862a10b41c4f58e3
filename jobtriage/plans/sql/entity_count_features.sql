SELECT account_id, job_id, quote_count, invoice_count, appointment_count, estimate_count,
       total_entity_count
FROM current_state
