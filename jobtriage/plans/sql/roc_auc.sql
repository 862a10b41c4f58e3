-- The area from the mid-ranks of the positives (Mann-Whitney).
WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY category ORDER BY threshold)
            + (count(*) OVER (PARTITION BY category, threshold) - 1) / 2 AS mid_rank
  FROM one_versus_rest_scores
), areas AS (
  SELECT category, count(*) FILTER (is_positive) AS positives,
         count(*) FILTER (NOT is_positive) AS negatives,
         (sum(mid_rank) FILTER (is_positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
  FROM categories LEFT JOIN ranked USING (category) GROUP BY category
)
SELECT * FROM areas UNION ALL SELECT 'macro avg', NULL, NULL, avg(auc) FROM areas
