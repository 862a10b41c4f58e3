SELECT entity_type || '_revisions' AS table_name, count(own_id) AS stored_rows,
       count(DISTINCT (account_id, own_id)) FILTER (is_last_entity_revision) AS extracted_rows,
       count(DISTINCT account_id) AS accounts
FROM unnest(['job', 'quote', 'invoice', 'appointment', 'estimate']) AS logs(entity_type)
LEFT JOIN all_revisions USING (entity_type)
GROUP BY ALL
UNION ALL
SELECT 'fe_actions', count(*), count(*), count(DISTINCT account_id) FROM fe_actions
