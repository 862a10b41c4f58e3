SELECT account_id, count(*) AS fe_total_action_count,
       count(DISTINCT action_category) AS fe_distinct_action_categories,
       min(action_date) AS first_action_date, max(action_date) AS last_action_date,
       DATE '2026-03-23' - last_action_date AS fe_days_since_last_action,
       count(*) / (last_action_date - first_action_date + 1) AS fe_action_velocity
FROM fe_actions WHERE account_id IS NOT NULL GROUP BY account_id
