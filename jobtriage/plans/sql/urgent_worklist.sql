SELECT account_id, job_id, money_at_risk, confidence, next_action_type,
       row_number() OVER (ORDER BY money_at_risk DESC, account_id, job_id) AS overall_rank,
       row_number() OVER (PARTITION BY account_id ORDER BY money_at_risk DESC, job_id) AS account_rank
FROM score_jobs JOIN assign_next_action USING (account_id, job_id, predicted_category)
WHERE predicted_category = 'Urgent'
