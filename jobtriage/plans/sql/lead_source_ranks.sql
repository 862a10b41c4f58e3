-- Lead sources from the commonest down.
SELECT lower(coalesce(lead_source, 'unknown')) AS source,
       row_number() OVER (ORDER BY count(*) DESC, source) AS source_rank
FROM current_jobs GROUP BY source
