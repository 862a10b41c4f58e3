SELECT account_id, job_id, age_days AS days_since_created, days_since_last_job_event,
       days_since_last_activity, days_since_quote_sent, bucket_number AS staleness_bucket
FROM current_state LEFT JOIN day_buckets ON days_since_last_activity BETWEEN first_day AND last_day
