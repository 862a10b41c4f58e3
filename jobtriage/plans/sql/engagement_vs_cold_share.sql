WITH per_account AS (
  SELECT account_id, max(fe_total_action_count) AS events, count(*) AS labelled,
         count(*) FILTER (v1_category = 'Cold') AS cold
  FROM job_engagement_features JOIN usable_labels USING (account_id, job_id)
  GROUP BY ALL
), bands(band, lowest, highest) AS (
  VALUES ('0', 0, 0), ('1-9', 1, 9), ('10-99', 10, 99), ('100-999', 100, 999), ('1000+', 1000, 1e18)
)
SELECT band, count(account_id) AS accounts, coalesce(sum(labelled), 0)::BIGINT AS jobs,
       coalesce(sum(cold), 0)::BIGINT AS cold_count, sum(cold) / sum(labelled) AS cold_share,
       avg(cold / labelled) AS mean_account_cold_share
FROM bands LEFT JOIN per_account ON events BETWEEN lowest AND highest
GROUP BY band
