SELECT status_clean, lifecycle_stage, count(*) AS jobs,
       jobs / sum(jobs) OVER (PARTITION BY status_clean) AS share
FROM rule_signals JOIN lifecycle_features USING (account_id, job_id)
GROUP BY status_clean, lifecycle_stage
