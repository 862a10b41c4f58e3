SELECT job_key, account_id, job_id, status, predicted_category, confidence, prob_null, prob_cold,
       prob_followup, prob_urgent, next_action_type, next_action_entity, next_action_reason,
       score_jobs.money_at_risk, days_since_created, days_since_last_activity,
       total_entity_count::BIGINT AS total_entity_count,
       completeness_score::INT AS completeness_score, lifecycle_stage::INT AS lifecycle_stage,
       has_emergency_language::INT AS has_emergency_language,
       has_overdue_invoice::INT AS has_overdue_invoice,
       fe_total_action_count::BIGINT AS fe_total_action_count, v1_category
FROM score_jobs
JOIN assign_next_action USING (account_id, job_id, predicted_category)
JOIN build_feature_matrix USING (account_id, job_id)
