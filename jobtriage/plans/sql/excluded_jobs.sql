SELECT account_id, job_id, rule_number, v1_reasoning AS reason
FROM rule_labels WHERE rule_number <= 3
