-- The scores of the jobs that have a usable label.
SELECT * FROM score_jobs JOIN usable_labels USING (account_id, job_id)
