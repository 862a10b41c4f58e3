SELECT account_id, job_id, job_key, status_clean, quote_count, invoice_count, appointment_count,
       estimate_count, open_quotes, has_draft_quote, has_sent_quote, has_approved_quote,
       has_draft_invoice, has_sent_invoice, has_overdue_invoice, has_settled_invoice,
       has_future_appointment, work_done, last_activity_ts, idle_days, money_at_risk
FROM current_state
