SELECT account_id, invoice_id, job_id, total,
       (lower(invoice_status) IN ('draft', 'created')) IS TRUE AS is_draft,
       (lower(invoice_status) IN ('sent', 'issued', 'overdue')) IS TRUE AS is_sent,
       is_overdue IS TRUE AS is_overdue,
       paid_timestamp IS NOT NULL AS has_payment,
       (lower(invoice_status) = 'paid') IS TRUE OR has_payment AS is_settled,
       is_sent AND NOT has_payment AS is_at_risk
FROM current_invoices
