SELECT file_name, count(*) AS line_count, count(invoice_id) AS accepted,
       count(*) FILTER (outcome NOT IN ('accepted', 'skipped')) AS rejected,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS accepted_total
FROM invoice_line_outcomes LEFT JOIN ingest_invoice_csv USING (line_id)
GROUP BY file_name
