-- One row for each job whose stored label is exactly a category.
SELECT DISTINCT account_id, job_id, v1_category, target
FROM job_labels JOIN categories ON v1_category = category
