WITH counted AS (
  SELECT category, sum(jobs) FILTER (actual_category = category) AS support,
         sum(jobs) FILTER (predicted_category = category) AS predicted,
         sum(jobs) FILTER (actual_category = predicted_category) AS correct
  FROM categories JOIN confusion_matrix ON category IN (actual_category, predicted_category)
  GROUP BY category
), judged AS (
  SELECT category, coalesce(correct / nullif(predicted, 0), 0) AS p,
         coalesce(correct / nullif(support, 0), 0) AS r,
         coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, support
  FROM counted
), lines AS (
  SELECT * FROM judged
  UNION ALL
  SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM judged
  UNION ALL
  SELECT 'weighted avg', sum(COLUMNS(['p', 'r', 'f']) * support) / greatest(sum(support), 1),
         sum(support)
  FROM judged
)
SELECT category, p AS precision_score, r AS recall_score, f AS f1_score, support::BIGINT AS support,
       (SELECT sum(correct) / greatest(sum(support), 1) FROM counted) AS accuracy
FROM lines
