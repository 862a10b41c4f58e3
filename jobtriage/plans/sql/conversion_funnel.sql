WITH totals AS (
  SELECT [sum(jobs), sum(quoted), sum(sent), sum(approved), sum(booked), sum(invoiced), sum(paid)]
           AS counts
  FROM funnel_by_lead_source
)
SELECT unnest(range(1, 8))::INT AS stage_number,
       unnest(['All jobs', 'Quote created', 'Quote sent', 'Quote approved', 'Appointment', 'Invoice',
               'Invoice paid']) AS stage,
       coalesce(unnest(counts), 0)::BIGINT AS jobs, unnest(counts) / counts[1] AS share
FROM totals
