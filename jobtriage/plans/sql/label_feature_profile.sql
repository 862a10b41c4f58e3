WITH cells AS (
  SELECT category, unnest(['days_since_created', 'days_since_last_activity', 'total_entity_count',
                           'money_at_risk', 'fe_total_action_count']) AS feature
  FROM categories
)
SELECT category, feature, count(value) AS jobs, avg(value) AS mean_value,
       median(value) AS median_value
FROM cells LEFT JOIN key_feature_values USING (category, feature)
GROUP BY ALL
