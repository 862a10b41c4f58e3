SELECT lower(coalesce(lead_source, 'unknown')) AS lead_source,
       coalesce(strftime(job_created_timestamp, '%Y-%m'), 'unknown') AS created_month,
       count(*) AS jobs,
       count(*) FILTER (quote_count > 0) AS quoted,
       count(*) FILTER (has_ever_sent_quote) AS sent,
       count(*) FILTER (has_approved_quote) AS approved,
       count(*) FILTER (appointment_count > 0) AS booked,
       count(*) FILTER (invoice_count > 0) AS invoiced,
       count(*) FILTER (has_settled_invoice) AS paid,
       paid / jobs AS paid_share, sum(money_at_risk)::DECIMAL(28, 2) AS money_at_risk
FROM current_state GROUP BY 1, 2
