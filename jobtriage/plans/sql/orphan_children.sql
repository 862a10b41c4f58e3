SELECT entity_type, account_id, own_id, job_id,
       if(job_id IS NULL, 'no_job_id', 'unknown_job') AS problem, amount
FROM current_children ANTI JOIN current_jobs USING (account_id, job_id)
