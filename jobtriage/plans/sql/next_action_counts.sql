SELECT next_action_type, count(*) AS jobs FROM assign_next_action GROUP BY ALL
