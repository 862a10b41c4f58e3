WITH counted AS (
  SELECT 4 - c.target AS display_order, category,
         (SELECT count(*) FROM labelled_scores WHERE v1_category = category) AS rule_jobs,
         (SELECT count(*) FROM score_jobs WHERE predicted_category = category) AS model_jobs,
         (SELECT count(*) FROM labelled_scores
          WHERE v1_category = category AND predicted_category = category) AS agreeing_jobs
  FROM categories AS c
)
SELECT *, sum(agreeing_jobs) OVER () / nullif(sum(model_jobs) OVER (), 0) AS agreement FROM counted
