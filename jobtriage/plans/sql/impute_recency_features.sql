SELECT account_id, job_id,
       coalesce(filled.days_since_created, -1) AS days_since_created,
       coalesce(filled.days_since_last_job_event, -1) AS days_since_last_job_event,
       coalesce(filled.days_since_last_activity, -1) AS days_since_last_activity,
       coalesce(filled.days_since_quote_sent, -1) AS days_since_quote_sent,
       coalesce(filled.staleness_bucket, 0) AS staleness_bucket,
       (5 - list_count([raw.days_since_created, raw.days_since_last_job_event,
                        raw.days_since_last_activity, raw.days_since_quote_sent,
                        raw.staleness_bucket]))::INT AS filled_values
FROM recency_features AS raw JOIN median_filled_recency AS filled USING (account_id, job_id)
