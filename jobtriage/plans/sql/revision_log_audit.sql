WITH entities AS (
  SELECT entity_type, account_id, own_id, max(entity_revision) AS highest_revision,
         max(entity_revision) FILTER (is_last_entity_revision) AS highest_flagged,
         count(DISTINCT entity_revision) FILTER (is_last_entity_revision) AS flagged_revisions
  FROM all_revisions GROUP BY ALL
)
SELECT entity_type, account_id, own_id,
       CASE WHEN flagged_revisions = 0 THEN 'no_flag'
            WHEN highest_flagged < highest_revision THEN 'stale_flag'
            WHEN flagged_revisions > 1 THEN 'several_flags' END AS problem,
       highest_revision, highest_flagged, flagged_revisions
FROM entities WHERE problem IS NOT NULL
