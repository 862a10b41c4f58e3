WITH gaps AS (
  SELECT account_id, epoch(action_timestamp - lag(action_timestamp) OVER (
           PARTITION BY account_id ORDER BY action_timestamp)) AS gap
  FROM fe_actions WHERE account_id IS NOT NULL AND action_timestamp IS NOT NULL
)
SELECT account_id, count(*) AS events, avg(gap) AS mean_gap_seconds, max(gap) AS max_gap_seconds
FROM gaps GROUP BY ALL
