SELECT target, category, count(job_id) AS jobs, jobs / nullif(sum(jobs) OVER (), 0) AS share
FROM categories LEFT JOIN usable_labels USING (target)
GROUP BY target, category
