WITH wide AS (
  SELECT 'job_revisions' AS table_name, count(*) AS row_count,
         [count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
          min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR, typeof(min(COLUMNS(*)))]
  FROM current_jobs
  UNION ALL BY NAME
  SELECT 'quote_revisions' AS table_name, count(*) AS row_count,
         [count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
          min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR, typeof(min(COLUMNS(*)))]
  FROM current_quotes
  UNION ALL BY NAME
  SELECT 'invoice_revisions' AS table_name, count(*) AS row_count,
         [count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
          min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR, typeof(min(COLUMNS(*)))]
  FROM current_invoices
  UNION ALL BY NAME
  SELECT 'appointment_revisions' AS table_name, count(*) AS row_count,
         [count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
          min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR, typeof(min(COLUMNS(*)))]
  FROM current_appointments
  UNION ALL BY NAME
  SELECT 'estimate_revisions' AS table_name, count(*) AS row_count,
         [count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
          min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR, typeof(min(COLUMNS(*)))]
  FROM current_estimates
  UNION ALL BY NAME
  SELECT 'fe_actions' AS table_name, count(*) AS row_count,
         [count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
          min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR, typeof(min(COLUMNS(*)))]
  FROM fe_actions
)
SELECT table_name, column_name,
       CASE figures[5] WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(figures[5]) END AS data_type,
       row_count, row_count - figures[1]::BIGINT AS null_count,
       null_count / nullif(row_count, 0) AS null_rate, figures[2]::BIGINT AS distinct_count,
       if(figures[5] = 'TIMESTAMP', figures[3][:19], figures[3]) AS min_value,
       if(figures[5] = 'TIMESTAMP', figures[4][:19], figures[4]) AS max_value
FROM wide UNPIVOT (figures FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
