WITH revisions AS (
  SELECT 'quote' AS kind, account_id, quote_id AS own_id, job_id, entity_revision, loaded_ts, total,
         CASE WHEN is_approved THEN 'approved'
              WHEN lower(quote_status) IN ('sent', 'issued') THEN 'open' ELSE 'other' END AS outcome
  FROM quote_revisions
  UNION ALL
  SELECT 'invoice', account_id, invoice_id, job_id, entity_revision, loaded_ts, total,
         CASE WHEN lower(invoice_status) = 'paid' OR paid_timestamp IS NOT NULL THEN 'paid'
              WHEN lower(invoice_status) IN ('sent', 'issued', 'overdue') THEN 'open' ELSE 'other' END
  FROM invoice_revisions
), known AS (
  SELECT * FROM revisions JOIN viewpoints ON loaded_ts < loaded_before
  QUALIFY row_number() OVER (
    PARTITION BY viewpoint, kind, account_id, own_id ORDER BY entity_revision DESC) = 1
), traced AS (
  SELECT account_id, earlier.job_id, earlier.total, later.outcome
  FROM known AS earlier JOIN known AS later USING (kind, account_id, own_id)
  WHERE earlier.viewpoint = '2026-02-21' AND earlier.outcome = 'open' AND later.viewpoint = '2026-03-23'
)
SELECT account_id, job_id, predicted_category, next_action_type, money_at_risk,
       coalesce(sum(total) FILTER (outcome = 'paid'), 0)::DECIMAL(28, 2) AS paid_amount,
       coalesce(sum(total) FILTER (outcome = 'approved'), 0)::DECIMAL(28, 2) AS approved_amount,
       coalesce(sum(total) FILTER (outcome = 'open'), 0)::DECIMAL(28, 2) AS open_amount,
       coalesce(sum(total) FILTER (outcome = 'other'), 0)::DECIMAL(28, 2) AS other_amount
FROM past_recommendations LEFT JOIN traced USING (account_id, job_id)
GROUP BY ALL
