-- Every job with a summary of its children, from each viewpoint.
WITH jobs AS (
  SELECT * FROM job_revisions
  JOIN viewpoints ON loaded_ts < loaded_before AND (is_last_entity_revision OR NOT needs_flag)
  QUALIFY row_number() OVER (
    PARTITION BY viewpoint, account_id, job_id ORDER BY entity_revision DESC) = 1
), quotes AS (
  SELECT *, lower(quote_status) AS state,
         state IN ('sent', 'issued') AND is_approved IS NOT TRUE AS at_risk,
         at_risk AND is_deleted IS NOT TRUE AS is_open,
         floor(epoch(as_of - coalesce(issued_timestamp, last_quote_event_ts)) / 86400)::BIGINT AS age
  FROM quote_revisions
  JOIN viewpoints ON loaded_ts < loaded_before AND (is_last_entity_revision OR NOT needs_flag)
  QUALIFY row_number() OVER (
    PARTITION BY viewpoint, account_id, quote_id ORDER BY entity_revision DESC) = 1
), invoices AS (
  SELECT *, lower(invoice_status) AS state, state IN ('sent', 'issued', 'overdue') AS is_sent
  FROM invoice_revisions
  JOIN viewpoints ON loaded_ts < loaded_before AND (is_last_entity_revision OR NOT needs_flag)
  QUALIFY row_number() OVER (
    PARTITION BY viewpoint, account_id, invoice_id ORDER BY entity_revision DESC) = 1
), appointments AS (
  SELECT * FROM appointment_revisions
  JOIN viewpoints ON loaded_ts < loaded_before AND (is_last_entity_revision OR NOT needs_flag)
  QUALIFY row_number() OVER (
    PARTITION BY viewpoint, account_id, appointment_id ORDER BY entity_revision DESC) = 1
), estimates AS (
  SELECT * FROM estimate_revisions
  JOIN viewpoints ON loaded_ts < loaded_before AND (is_last_entity_revision OR NOT needs_flag)
  QUALIFY row_number() OVER (
    PARTITION BY viewpoint, account_id, estimate_id ORDER BY entity_revision DESC) = 1
), q AS (
  SELECT viewpoint, account_id, job_id, count(*) AS n, max(last_quote_event_ts) AS seen,
         bool_or(job_is_demo) AS demo,
         bool_or(state IN ('draft', 'created')) AS draft,
         bool_or(state IN ('sent', 'issued')) AS sent,
         bool_or(state IN ('sent', 'issued', 'approved', 'rejected')) AS ever_sent,
         max(issued_timestamp) FILTER (state IN ('sent', 'issued', 'approved', 'rejected')) AS sent_ts,
         bool_or(is_approved) AS approved,
         max(total) AS largest, sum(total) AS summed, sum(total) FILTER (at_risk) AS risk,
         count(*) FILTER (is_open) AS open_quotes,
         min(age) FILTER (is_open AND age BETWEEN 3 AND 14) AS warm_days,
         min(age) FILTER (is_open AND age BETWEEN 15 AND 60) AS waiting_days
  FROM quotes GROUP BY ALL
), i AS (
  SELECT viewpoint, account_id, job_id, count(*) AS n, max(last_invoice_event_ts) AS seen,
         bool_or(state IN ('draft', 'created')) AS draft, bool_or(is_sent) AS sent,
         max(issued_timestamp) FILTER (is_sent OR state = 'paid') AS sent_ts,
         bool_or(is_overdue) AS overdue, count(paid_timestamp) > 0 AS paid,
         bool_or(state = 'paid' OR paid_timestamp IS NOT NULL) AS settled,
         max(total) AS largest, sum(total) AS summed, sum(total) FILTER (is_overdue) AS late,
         sum(total) FILTER (is_sent AND paid_timestamp IS NULL) AS risk
  FROM invoices GROUP BY ALL
), a AS (
  SELECT viewpoint, account_id, job_id, count(*) AS n, max(last_appt_event_ts) AS seen,
         bool_or(job_is_demo) AS demo, bool_or(start_date::DATE > as_of::DATE) AS future,
         bool_or(lower(last_appt_event_type) LIKE '%completed%') AS completed
  FROM appointments GROUP BY ALL
), e AS (
  SELECT viewpoint, account_id, job_id, count(*) AS n, max(last_estimate_event_ts) AS seen,
         bool_or(job_is_demo) AS demo
  FROM estimates GROUP BY ALL
)
SELECT jobs.*, jobs.account_id || '|' || jobs.job_id AS job_key,
       lower(coalesce(status, '')) AS status_lower,
       regexp_replace(status_lower, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS status_clean,
       coalesce(q.n, 0) AS quote_count, coalesce(i.n, 0) AS invoice_count,
       coalesce(a.n, 0) AS appointment_count, coalesce(e.n, 0) AS estimate_count,
       quote_count + invoice_count + appointment_count + estimate_count AS total_entity_count,
       greatest(last_job_event_ts, q.seen, i.seen, a.seen, e.seen) AS last_activity_ts,
       floor(epoch(as_of - job_created_timestamp) / 86400)::BIGINT AS age_days,
       floor(epoch(as_of - last_job_event_ts) / 86400)::BIGINT AS days_since_last_job_event,
       floor(epoch(as_of - last_activity_ts) / 86400)::BIGINT AS days_since_last_activity,
       floor(epoch(as_of - q.sent_ts) / 86400)::BIGINT AS days_since_quote_sent,
       floor(epoch(as_of - i.sent_ts) / 86400)::BIGINT AS days_since_invoice_sent,
       coalesce(days_since_last_activity, age_days, 999) AS idle_days,
       CASE WHEN status_lower IN ('done', 'work completed', 'invoiced', 'completed') THEN 'yes'
            WHEN a.completed THEN 'yes'
            WHEN a.n IS NULL AND status_lower IN ('new', 'quoted', 'confirmed', '') THEN 'no'
            ELSE 'unclear' END AS work_done,
       (q.demo OR a.demo OR e.demo
        OR regexp_matches(lower(concat(job_title, job_description)), 'demo|test')) IS TRUE AS is_demo,
       'leak|flood|urgent|asap|broken|no hot water|safety|emergency|burst|damage|dangerous'
         AS emergency_words,
       q.draft IS TRUE AS has_draft_quote, q.sent IS TRUE AS has_sent_quote,
       q.ever_sent IS TRUE AS has_ever_sent_quote, q.approved IS TRUE AS has_approved_quote,
       i.draft IS TRUE AS has_draft_invoice, i.sent IS TRUE AS has_sent_invoice,
       i.overdue IS TRUE AS has_overdue_invoice, i.paid IS TRUE AS has_paid_invoice,
       i.settled IS TRUE AS has_settled_invoice, a.future IS TRUE AS has_future_appointment,
       coalesce(q.open_quotes, 0) AS open_quotes, q.warm_days, q.waiting_days,
       coalesce(q.largest, 0)::DECIMAL(28, 2) AS max_quote_total,
       coalesce(q.summed, 0)::DECIMAL(28, 2) AS sum_quote_total,
       coalesce(q.risk, 0)::DECIMAL(28, 2) AS sent_quote_amount,
       coalesce(i.largest, 0)::DECIMAL(28, 2) AS max_invoice_total,
       coalesce(i.summed, 0)::DECIMAL(28, 2) AS sum_invoice_total,
       coalesce(i.risk, 0)::DECIMAL(28, 2) AS unpaid_invoice_amount,
       coalesce(i.late, 0)::DECIMAL(28, 2) AS overdue_amount,
       (unpaid_invoice_amount + sent_quote_amount)::DECIMAL(28, 2) AS money_at_risk
FROM jobs
LEFT JOIN q USING (viewpoint, account_id, job_id)
LEFT JOIN i USING (viewpoint, account_id, job_id)
LEFT JOIN a USING (viewpoint, account_id, job_id)
LEFT JOIN e USING (viewpoint, account_id, job_id)
