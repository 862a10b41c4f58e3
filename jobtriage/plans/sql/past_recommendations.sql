-- Each job's category and action from the stored scorecard, as they would have been 30 days ago.
WITH past AS (SELECT * FROM state_by_viewpoint WHERE viewpoint = '2026-02-21'
), inputs AS (
  SELECT account_id, job_id, 1 AS intercept,
         coalesce(days_since_last_activity, median(days_since_last_activity) OVER (), -1)
           AS days_since_last_activity,
         has_paid_invoice::INT AS has_paid_invoice, has_overdue_invoice::INT AS has_overdue_invoice,
         ln(1 + greatest(money_at_risk, 0)) AS log_money_at_risk,
         (status_lower IN ('cancelled', 'canceled'))::INT AS status_is_cancelled,
         regexp_matches(lower(concat(job_title, ' ', job_description)), emergency_words)::INT
           AS has_emergency_language,
         (status_lower IN ('done', 'work completed', 'invoiced', 'completed') AND invoice_count = 0)::INT
           AS work_done_no_invoice,
         (has_approved_quote AND appointment_count + invoice_count = 0)::INT AS approved_no_next_step,
         (has_draft_quote AND NOT has_sent_quote)::INT AS draft_quote_unsent,
         (has_draft_invoice AND NOT has_sent_invoice)::INT AS draft_invoice_unsent,
         (estimate_count > 0 AND quote_count = 0)::INT AS estimate_no_quote
  FROM past
), terms AS (
  SELECT * REPLACE (value::DECIMAL(24, 15) AS value)
  FROM inputs UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (account_id, job_id))))
), summed AS (
  SELECT account_id, job_id,
         [coalesce(sum(value * no_action), 0), coalesce(sum(value * cold), 0),
          coalesce(sum(value * follow_up), 0), coalesce(sum(value * urgent), 0)] AS scores
  FROM terms LEFT JOIN model_weights USING (feature) GROUP BY account_id, job_id
)
SELECT account_id, job_id, category AS predicted_category, CASE
         WHEN category = 'NoAction' THEN NULL
         WHEN past.has_overdue_invoice THEN 'ChasePayment'
         WHEN work_done_no_invoice THEN 'CreateInvoice'
         WHEN draft_invoice_unsent THEN 'SendInvoice'
         WHEN approved_no_next_step THEN 'BookAppointment'
         WHEN draft_quote_unsent THEN 'SendQuote'
         WHEN estimate_no_quote THEN 'CreateQuote'
         WHEN status_lower = 'confirmed' AND appointment_count = 0 THEN 'BookAppointment'
         WHEN has_sent_quote AND NOT has_approved_quote THEN 'FollowUpQuote'
         WHEN category != 'Cold' AND quote_count = 0 THEN 'CreateQuote'
         ELSE 'ReviewJob' END AS next_action_type,
       money_at_risk
FROM past
JOIN inputs USING (account_id, job_id)
JOIN summed USING (account_id, job_id)
JOIN categories ON target = list_position(scores, list_max(scores)) - 1
