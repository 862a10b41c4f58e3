-- The recency features with nulls filled by the median, which is null if no job has a value.
SELECT account_id, job_id,
       coalesce(COLUMNS('days_since.*|staleness.*'), median(COLUMNS('days_since.*|staleness.*')) OVER ())
FROM recency_features
