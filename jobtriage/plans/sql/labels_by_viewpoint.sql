-- The rule label of every job, from each viewpoint.
WITH decided AS (
  SELECT *, CASE
    WHEN is_demo THEN (1, 'Demo or test job')
    WHEN status_clean IN ('cancelled', 'canceled') THEN (2, 'Job cancelled')
    WHEN has_settled_invoice AND NOT (has_overdue_invoice OR has_sent_invoice) THEN (3, 'Fully paid')
    WHEN has_overdue_invoice AND work_done = 'yes' THEN (4, 'Overdue invoice, work completed')
    WHEN work_done = 'yes' AND invoice_count = 0 THEN (5, 'Work done, no invoice')
    WHEN age_days < 14 AND status_clean NOT IN ('done', 'completed', 'invoiced')
         AND regexp_matches(lower(concat(job_description, ' ', job_title)), emergency_words)
      THEN (6, 'Emergency language, recent job')
    WHEN warm_days IS NOT NULL THEN (7, 'Quote sent ' || warm_days || 'd ago, warm lead')
    WHEN has_approved_quote AND appointment_count + invoice_count = 0
      THEN (8, 'Approved quote, no appointment/invoice')
    WHEN has_overdue_invoice AND idle_days BETWEEN 14 AND 60
      THEN (9, 'Overdue invoice, work status unclear')
    WHEN has_draft_quote AND NOT has_sent_quote THEN (10, 'Draft quote never sent')
    WHEN waiting_days IS NOT NULL THEN (11, 'Quote sent ' || waiting_days || 'd ago, no response')
    WHEN status_clean = 'confirmed' AND appointment_count = 0 THEN (12, 'Confirmed, no appointment')
    WHEN has_draft_invoice AND NOT has_sent_invoice THEN (13, 'Draft invoice not sent')
    WHEN total_entity_count > 0 AND idle_days BETWEEN 14 AND 60
         AND status_clean NOT IN ('done', 'completed', 'invoiced', 'paid')
      THEN (14, 'Active job quiet ' || idle_days || 'd')
    WHEN estimate_count > 0 AND quote_count = 0 THEN (15, 'Estimate exists, no quote created')
    WHEN idle_days >= 60 AND status_clean NOT IN ('done', 'completed', 'paid')
      THEN (16, 'Inactive ' || idle_days || 'd')
    WHEN total_entity_count = 0 AND age_days >= 30 AND status_clean NOT IN ('done', 'completed')
      THEN (17, 'Ghost lead, ' || age_days || 'd old')
    WHEN status_clean IN ('done', 'completed', 'invoiced', 'paid') THEN (18, 'Job complete')
    ELSE (19, 'Insufficient data') END AS rule
  FROM state_by_viewpoint
)
SELECT viewpoint, account_id, job_id, job_key, rule[1] AS rule_number,
       CASE WHEN rule_number BETWEEN 4 AND 8 THEN 'Urgent'
            WHEN rule_number BETWEEN 9 AND 15 THEN 'Require Follow Up'
            WHEN rule_number BETWEEN 16 AND 17 THEN 'Cold'
            ELSE 'NoAction' END AS v1_category,
       rule[2] AS v1_reasoning,
       if(v1_category = 'NoAction', 0, money_at_risk)::DECIMAL(28, 2) AS v1_money_at_risk,
       is_demo AS v1_is_demo, total_entity_count > 0 AS v1_has_engagement
FROM decided
