SELECT action_category, count(*) AS events
FROM fe_actions WHERE action_category IS NOT NULL GROUP BY ALL
