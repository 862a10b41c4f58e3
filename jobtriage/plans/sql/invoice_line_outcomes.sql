-- The fields of each imported line, and what becomes of it.
WITH split AS (
  SELECT *, [
    if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
  ] AS fields
  FROM invoice_csv_lines
)
SELECT *, CASE
  WHEN line_text IS NULL OR line_text = '' OR starts_with(line_text, 'invoice_id,') THEN 'skipped'
  WHEN len(fields) != 12 THEN 'field_count'
  WHEN NOT regexp_full_match(fields[1], '[0-9]+') OR try_cast(fields[1] AS BIGINT) IS NULL
    THEN 'bad_invoice_id'
  WHEN fields[2] = '' THEN 'no_account'
  ELSE 'accepted' END AS outcome
FROM split
