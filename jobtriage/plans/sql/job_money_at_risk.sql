SELECT account_id, job_id, unpaid_invoice_amount, sent_quote_amount, money_at_risk, overdue_amount
FROM current_state
