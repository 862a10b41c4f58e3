WITH cells AS (
  SELECT category AS v1_category, unnest(list(category) OVER ()) AS predicted_category
  FROM categories
)
SELECT v1_category AS actual_category, predicted_category, count(job_id) AS jobs,
       jobs / nullif(sum(jobs) OVER (PARTITION BY v1_category), 0) AS share
FROM cells LEFT JOIN labelled_scores USING (v1_category, predicted_category)
GROUP BY v1_category, predicted_category
