WITH steps AS (
  SELECT category, threshold, count(*) FILTER (is_positive) AS pos,
         count(*) FILTER (NOT is_positive) AS neg
  FROM one_versus_rest_scores GROUP BY ALL
  UNION ALL
  SELECT category, NULL, 0, 0 FROM categories
)
SELECT category, row_number() OVER falling - 1 AS point_number, threshold,
       sum(neg) OVER falling / sum(neg) OVER whole AS fpr,
       sum(pos) OVER falling / sum(pos) OVER whole AS tpr
FROM steps
WINDOW whole AS (PARTITION BY category),
       falling AS (PARTITION BY category ORDER BY threshold DESC NULLS FIRST)
QUALIFY sum(pos) OVER whole > 0 AND sum(neg) OVER whole > 0
