SELECT account_id, job_id, (quote_count > 0)::INT AS has_quote,
       (invoice_count > 0)::INT AS has_invoice, (appointment_count > 0)::INT AS has_appointment,
       (estimate_count > 0)::INT AS has_estimate, (total_entity_count > 0)::INT AS has_any_entity,
       has_estimate + has_quote + (days_since_quote_sent IS NOT NULL)::INT + has_approved_quote::INT
         + has_appointment + has_invoice + has_paid_invoice::INT AS completeness_score,
       greatest(6 * has_paid_invoice::INT, 5 * has_invoice, 4 * has_appointment,
                3 * has_approved_quote::INT, 2 * has_quote, has_estimate) AS lifecycle_stage,
       has_draft_quote::INT AS has_draft_quote, has_sent_quote::INT AS has_sent_quote,
       has_draft_invoice::INT AS has_draft_invoice, has_sent_invoice::INT AS has_sent_invoice
FROM current_state
