WITH counted AS (
  SELECT count(*) AS all_jobs,
         count(*) FILTER (quote_count > 0) AS "Quotes",
         count(*) FILTER (invoice_count > 0) AS "Invoices",
         count(*) FILTER (appointment_count > 0) AS "Appointments",
         count(*) FILTER (estimate_count > 0) AS "Estimates",
         count(*) FILTER (total_entity_count = 0) AS "Ghost leads"
  FROM current_state
)
SELECT entity_type, jobs, jobs / nullif(all_jobs, 0) AS share
FROM counted UNPIVOT (jobs FOR entity_type IN (COLUMNS(* EXCLUDE (all_jobs))))
