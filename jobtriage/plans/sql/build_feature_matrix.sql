WITH joined AS (
  SELECT * EXCLUDE (lead_source, sent_quote_amount), sent_quote_amount
  FROM median_filled_recency
  JOIN entity_count_features USING (account_id, job_id)
  JOIN financial_features USING (account_id, job_id)
  JOIN lifecycle_features USING (account_id, job_id)
  JOIN behaviour_features USING (account_id, job_id)
  JOIN lead_source_features USING (account_id, job_id)
  JOIN job_engagement_features USING (account_id, job_id)
), numbers AS (
  SELECT account_id, job_id, COLUMNS(* EXCLUDE (account_id, job_id))::DOUBLE FROM joined
)
SELECT job_key, account_id, job_id, status, numbers.* EXCLUDE (account_id, job_id), v1_category, target
FROM current_state
JOIN numbers USING (account_id, job_id)
LEFT JOIN (SELECT DISTINCT * FROM job_labels) USING (account_id, job_id)
LEFT JOIN categories ON category = v1_category
