WITH inputs AS (
  SELECT account_id, job_id, days_since_last_activity, has_paid_invoice, has_overdue_invoice,
         log_money_at_risk, status_is_cancelled, has_emergency_language, work_done_no_invoice,
         approved_no_next_step, draft_quote_unsent, draft_invoice_unsent, estimate_no_quote
  FROM impute_recency_features
  JOIN financial_features USING (account_id, job_id)
  JOIN behaviour_features USING (account_id, job_id)
)
SELECT account_id, job_id, feature, value::DOUBLE AS feature_value
FROM inputs UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (account_id, job_id))))
