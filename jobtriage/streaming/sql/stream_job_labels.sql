SELECT account_id, job_id, rule_number, v1_category, v1_reasoning, v1_money_at_risk
FROM labels_by_viewpoint WHERE viewpoint = 'highest'
