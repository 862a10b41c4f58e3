SELECT bucket_number, bucket, count(job_id) AS jobs
FROM day_buckets LEFT JOIN current_jobs
  ON floor(epoch(TIMESTAMP '2026-03-23' - job_created_timestamp) / 86400)
     BETWEEN first_day AND last_day
GROUP BY ALL
