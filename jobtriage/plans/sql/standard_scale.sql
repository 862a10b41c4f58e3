WITH filled AS (
  SELECT * EXCLUDE (job_key, status, sent_quote_amount, v1_category) REPLACE (
           coalesce(days_since_created, -1) AS days_since_created,
           coalesce(days_since_last_job_event, -1) AS days_since_last_job_event,
           coalesce(days_since_last_activity, -1) AS days_since_last_activity,
           coalesce(days_since_quote_sent, -1) AS days_since_quote_sent,
           coalesce(staleness_bucket, 0) AS staleness_bucket)
  FROM build_feature_matrix
)
SELECT account_id, job_id, target,
       (COLUMNS(* EXCLUDE (account_id, job_id, target))
        - coalesce(avg(if(target IS NULL, NULL, COLUMNS(* EXCLUDE (account_id, job_id, target))))
                   OVER (), 0))
       / coalesce(nullif(
           stddev_pop(if(target IS NULL, NULL, COLUMNS(* EXCLUDE (account_id, job_id, target))))
           OVER (), 0), 1)
FROM filled
