SELECT account_id, job_id, max_quote_total, sum_quote_total,
       has_approved_quote::INT AS has_approved_quote, max_invoice_total, sum_invoice_total,
       has_paid_invoice::INT AS has_paid_invoice, has_overdue_invoice::INT AS has_overdue_invoice,
       overdue_amount, unpaid_invoice_amount, sent_quote_amount, money_at_risk,
       ln(1 + greatest(max_quote_total, 0)) AS log_max_quote_total,
       ln(1 + greatest(sum_quote_total, 0)) AS log_sum_quote_total,
       ln(1 + greatest(max_invoice_total, 0)) AS log_max_invoice_total,
       ln(1 + greatest(sum_invoice_total, 0)) AS log_sum_invoice_total,
       ln(1 + greatest(money_at_risk, 0)) AS log_money_at_risk,
       ln(1 + greatest(overdue_amount, 0)) AS log_overdue_amount
FROM current_state
