WITH variables AS (
  SELECT feature FROM target_correlation WHERE strength_rank <= 15 UNION ALL SELECT 'target'
), chosen AS (
  SELECT * FROM feature_values SEMI JOIN variables USING (feature)
), measured AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b,
         nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
  FROM chosen AS a JOIN chosen AS b USING (account_id, job_id) GROUP BY ALL
), pairs AS (
  SELECT feature AS feature_a, unnest(list(feature) OVER ()) AS feature_b FROM variables
)
SELECT * FROM pairs LEFT JOIN measured USING (feature_a, feature_b)
