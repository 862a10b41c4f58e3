SELECT account_id, count(*) AS total_jobs,
       count(*) FILTER (predicted_category = 'Urgent') AS urgent_count,
       count(*) FILTER (predicted_category = 'Require Follow Up') AS followup_count,
       count(*) FILTER (predicted_category = 'Cold') AS cold_count,
       sum(money_at_risk)::DECIMAL(28, 2) AS total_money_at_risk, avg(confidence) AS avg_confidence,
       row_number() OVER (ORDER BY total_money_at_risk DESC, account_id) AS risk_rank
FROM score_jobs GROUP BY account_id
