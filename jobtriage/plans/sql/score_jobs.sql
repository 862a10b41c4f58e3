WITH inputs AS (
  SELECT account_id, job_id, money_at_risk, 1 AS intercept, days_since_last_activity,
         has_paid_invoice, has_overdue_invoice, log_money_at_risk, status_is_cancelled,
         has_emergency_language, work_done_no_invoice, approved_no_next_step, draft_quote_unsent,
         draft_invoice_unsent, estimate_no_quote
  FROM impute_recency_features
  JOIN financial_features USING (account_id, job_id)
  JOIN behaviour_features USING (account_id, job_id)
), terms AS (
  SELECT * REPLACE (value::DECIMAL(24, 15) AS value)
  FROM inputs UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (account_id, job_id, money_at_risk))))
), summed AS (
  SELECT account_id, job_id, money_at_risk,
         [coalesce(sum(value * no_action), 0), coalesce(sum(value * cold), 0),
          coalesce(sum(value * follow_up), 0), coalesce(sum(value * urgent), 0)] AS scores
  FROM terms LEFT JOIN model_weights USING (feature) GROUP BY account_id, job_id, money_at_risk
), raised AS (
  SELECT *, [exp(score - list_max(scores)) FOR score IN scores] AS odds FROM summed
)
SELECT account_id, job_id, category AS predicted_category,
       odds[1] / list_sum(odds) AS prob_null, odds[2] / list_sum(odds) AS prob_cold,
       odds[3] / list_sum(odds) AS prob_followup, odds[4] / list_sum(odds) AS prob_urgent,
       list_max(odds) / list_sum(odds) AS confidence, money_at_risk
FROM raised JOIN categories ON target = list_position(scores, list_max(scores)) - 1
