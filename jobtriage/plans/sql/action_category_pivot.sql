SELECT account_id,
       count(*) FILTER (action_category = 'Workflow Management') AS fe_workflow_management_count,
       count(*) FILTER (action_category = 'Quote Sent') AS fe_quote_sent_count,
       count(*) FILTER (action_category = 'Invoice Sent') AS fe_invoice_sent_count,
       count(*) FILTER (action_category = 'Estimate Sent') AS fe_estimate_sent_count,
       count(*) FILTER (action_category = 'Appointment Created') AS fe_appointment_created_count,
       count(*) FILTER (action_category = 'New Job Created') AS fe_new_job_created_count,
       count(*) FILTER (action_category = 'Note Added') AS fe_note_added_count,
       count(*) FILTER (action_category = 'Payment Receipt Sent') AS fe_payment_receipt_sent_count,
       count(*) - fe_workflow_management_count - fe_quote_sent_count - fe_invoice_sent_count
         - fe_estimate_sent_count - fe_appointment_created_count - fe_new_job_created_count
         - fe_note_added_count - fe_payment_receipt_sent_count AS fe_other_count
FROM fe_actions WHERE account_id IS NOT NULL GROUP BY account_id
