SELECT account_id, job_id, rule_number, v1_reasoning AS reason, v1_money_at_risk AS money_at_risk
FROM rule_labels WHERE v1_category = 'Cold'
