SELECT account_id, job_id, earlier.v1_category AS previous_category,
       today.v1_category, today.v1_reasoning, today.v1_money_at_risk,
       CASE WHEN earlier.v1_category IS NULL THEN 'inserted'
            WHEN today.v1_category = earlier.v1_category
                 AND today.v1_reasoning = earlier.v1_reasoning
                 AND today.v1_money_at_risk = earlier.v1_money_at_risk THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM (SELECT * FROM labels_by_viewpoint WHERE viewpoint = '2026-03-23') AS today
LEFT JOIN (SELECT * FROM labels_by_viewpoint WHERE viewpoint = '2026-03-22') AS earlier
  USING (account_id, job_id)
