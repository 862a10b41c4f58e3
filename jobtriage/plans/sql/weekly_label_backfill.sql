WITH dated AS (SELECT *, try_cast(viewpoint AS DATE) AS as_of_date FROM labels_by_viewpoint)
SELECT later.as_of_date, coalesce(earlier.v1_category, 'Absent') AS previous_category,
       later.v1_category AS category, count(*) AS jobs,
       sum(later.v1_money_at_risk)::DECIMAL(28, 2) AS money_at_risk
FROM dated AS later
LEFT JOIN dated AS earlier ON earlier.as_of_date = later.as_of_date - 7
  AND earlier.account_id = later.account_id AND earlier.job_id = later.job_id
WHERE later.viewpoint IN ('2026-03-09', '2026-03-16', '2026-03-23')
GROUP BY ALL
