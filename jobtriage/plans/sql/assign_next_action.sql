WITH chosen AS (
  SELECT account_id, job_id, predicted_category, CASE
    WHEN predicted_category = 'NoAction' THEN [NULL, NULL, 'No action needed']
    WHEN has_overdue_invoice
      THEN ['ChasePayment', 'Invoice', 'Overdue invoice needs payment follow-up']
    WHEN work_done_no_invoice
      THEN ['CreateInvoice', 'Invoice', 'Work completed but no invoice created']
    WHEN draft_invoice_unsent THEN ['SendInvoice', 'Invoice', 'Draft invoice exists but not sent']
    WHEN approved_no_next_step
      THEN ['BookAppointment', 'Appointment', 'Quote approved but no appointment booked']
    WHEN draft_quote_unsent THEN ['SendQuote', 'Quote', 'Draft quote exists but not sent']
    WHEN estimate_no_quote THEN ['CreateQuote', 'Quote', 'Estimate sent but no quote created']
    WHEN status_is_confirmed AND NOT has_appointment
      THEN ['BookAppointment', 'Appointment', 'Job confirmed but no appointment booked']
    WHEN has_sent_quote AND NOT has_approved_quote
      THEN ['FollowUpQuote', 'Quote', 'Quote sent but no response yet']
    WHEN predicted_category != 'Cold' AND NOT has_quote
      THEN ['CreateQuote', 'Quote', 'No quote exists — create one to progress the job']
    ELSE ['ReviewJob', 'Job', 'General review recommended'] END AS next_action
  FROM score_jobs
  JOIN financial_features USING (account_id, job_id)
  JOIN lifecycle_features USING (account_id, job_id)
  JOIN behaviour_features USING (account_id, job_id)
)
SELECT account_id, job_id, predicted_category, next_action[1] AS next_action_type,
       next_action[2] AS next_action_entity, next_action[3] AS next_action_reason
FROM chosen
