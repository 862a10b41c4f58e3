WITH pushes AS (
  SELECT account_id, job_id, predicted_category, feature, feature_value,
         (feature_value - avg(feature_value) OVER (PARTITION BY feature))
         * coalesce([no_action, cold, follow_up, urgent][target + 1]
                    - (no_action + cold + follow_up + urgent) * 0.25, 0) AS contribution
  FROM scorecard_values
  JOIN score_jobs USING (account_id, job_id)
  JOIN categories ON category = predicted_category
  LEFT JOIN model_weights USING (feature)
)
SELECT *, row_number() OVER (
            PARTITION BY account_id, job_id ORDER BY round(contribution, 9) DESC, feature
          )::INTEGER AS contribution_rank
FROM pushes
