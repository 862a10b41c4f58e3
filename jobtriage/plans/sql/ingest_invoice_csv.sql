WITH readings AS (
  SELECT line_id, fields,
    [if(regexp_full_match(f, '[0-9]+'), try_cast(f AS BIGINT), NULL) FOR f IN fields] AS ids,
    [CASE lower(f) WHEN 'true' THEN true WHEN 'false' THEN false END FOR f IN fields] AS flags,
    [CASE WHEN f NOT LIKE '0000%' AND regexp_full_match(
                 f, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
          THEN try_cast(f[:19] AS TIMESTAMP) - to_minutes(coalesce(
                 try_cast(f[20:22] AS INT) * 60 + try_cast(f[20] || f[24:25] AS INT), 0)) END
     FOR f IN fields] AS times
  FROM invoice_line_outcomes WHERE outcome = 'accepted'
)
SELECT line_id, ids[1] AS invoice_id, fields[2] AS account_id, ids[3] AS job_id,
       times[4] AS issued_timestamp, times[5] AS paid_timestamp, times[6] AS due_timestamp,
       if(regexp_full_match(fields[7], '-?\d{1,16}(\.\d{1,2})?'), fields[7], NULL)::DECIMAL(18, 2)
         AS total,
       nullif(fields[8], '') AS invoice_status, flags[9] AS is_finalized, flags[10] AS is_overdue,
       nullif(fields[11], '') AS invoice_type, times[12] AS last_invoice_event_ts
FROM readings
