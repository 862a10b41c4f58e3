WITH scopes AS (
  SELECT 4 - target AS display_order, category, category AS predicted_category FROM categories
  UNION ALL
  SELECT 5, 'Actionable', unnest(['Urgent', 'Require Follow Up'])
)
SELECT display_order, category, count(job_id) AS jobs,
       count(job_id) / nullif((SELECT count(*) FROM score_jobs), 0) AS share,
       coalesce(sum(money_at_risk), 0)::DECIMAL(28, 2) AS money_at_risk
FROM scopes LEFT JOIN score_jobs USING (predicted_category)
GROUP BY display_order, category
