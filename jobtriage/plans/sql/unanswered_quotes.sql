WITH aged AS (
  SELECT *, floor(epoch(
           TIMESTAMP '2026-03-23' - coalesce(issued_timestamp, last_quote_event_ts)) / 86400) AS age
  FROM current_quotes SEMI JOIN current_jobs USING (account_id, job_id)
)
SELECT account_id, job_id, count(*) AS unanswered_count, max(age)::BIGINT AS oldest_days,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS unanswered_amount
FROM aged
WHERE lower(quote_status) IN ('sent', 'issued') AND age > 60
  AND is_approved IS NOT TRUE AND is_deleted IS NOT TRUE
GROUP BY ALL
