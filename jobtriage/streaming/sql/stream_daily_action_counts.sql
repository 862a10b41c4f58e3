SELECT action_timestamp::DATE AS event_day, action_category, count(*) AS events,
       count(DISTINCT account_id) AS accounts
FROM fe_actions WHERE action_timestamp IS NOT NULL AND action_category IS NOT NULL
GROUP BY ALL
