SELECT account_id, job_id,
       regexp_matches(lower(concat(job_title, ' ', job_description)), emergency_words)::INT
         AS has_emergency_language,
       (status_lower IN ('done', 'work completed', 'invoiced', 'completed'))::INT
         AS status_indicates_done,
       (status_lower IN ('cancelled', 'canceled'))::INT AS status_is_cancelled,
       (status_lower = 'new')::INT AS status_is_new,
       (status_lower = 'quoted')::INT AS status_is_quoted,
       (status_lower = 'confirmed')::INT AS status_is_confirmed,
       (status_lower = 'new' AND total_entity_count > 0)::INT AS status_mismatch,
       has_future_appointment::INT AS has_future_appointment,
       (status_indicates_done = 1 AND invoice_count = 0)::INT AS work_done_no_invoice,
       (has_approved_quote AND appointment_count + invoice_count = 0)::INT AS approved_no_next_step,
       (estimate_count > 0 AND quote_count = 0)::INT AS estimate_no_quote,
       (has_draft_quote AND NOT has_sent_quote)::INT AS draft_quote_unsent,
       (has_draft_invoice AND NOT has_sent_invoice)::INT AS draft_invoice_unsent
FROM current_state
