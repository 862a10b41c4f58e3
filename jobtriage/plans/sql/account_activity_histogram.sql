-- Counts are doubled so that the half steps around a single count stay whole numbers.
WITH bounds AS (
  SELECT 2 * min(n) - (min(n) = max(n))::INT AS lo, 2 * max(n) + (min(n) = max(n))::INT AS hi,
         median(n) AS median_events
  FROM (SELECT fe_total_action_count AS n FROM account_engagement) HAVING count(*) > 0
), bins AS (
  SELECT *, unnest(range(1, 26))::INT AS bin FROM bounds
)
SELECT bin, (lo + (hi - lo) * (bin - 1) / 25) / 2 AS bin_low,
       (lo + (hi - lo) * bin / 25) / 2 AS bin_high, count(account_id) AS accounts, median_events
FROM bins LEFT JOIN account_engagement
  ON 25 * (2 * fe_total_action_count - lo) >= (hi - lo) * (bin - 1)
  AND (25 * (2 * fe_total_action_count - lo) < (hi - lo) * bin OR bin = 25)
GROUP BY ALL
