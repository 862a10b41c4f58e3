SELECT 'coverage' AS report, entity_type AS item, jobs::DOUBLE AS figure, share FROM entity_coverage
UNION ALL
SELECT 'staleness', bucket, jobs, NULL FROM staleness_distribution
UNION ALL
SELECT 'funnel', stage, jobs, share FROM conversion_funnel
UNION ALL
SELECT 'action_categories', action_category, events, NULL FROM action_category_counts
UNION ALL
SELECT 'account_activity', bin::VARCHAR, accounts, NULL FROM account_activity_histogram
UNION ALL
SELECT DISTINCT 'account_activity', 'median', median_events, NULL FROM account_activity_histogram
UNION ALL
SELECT 'labels', category, jobs, share FROM label_balance
