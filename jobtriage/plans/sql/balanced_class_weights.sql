SELECT account_id, job_id, target,
       count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target))
         AS class_weight
FROM usable_labels
