SELECT account_id, job_id, source AS lead_source, (customer_id IS NOT NULL)::INT AS has_customer,
       (estimate_count > 0 AND quote_count > 0)::INT AS estimate_to_quote,
       (quote_count > 0 AND invoice_count > 0)::INT AS quote_to_invoice,
       (source_rank = 1)::INT AS lead_source_1, (source_rank = 2)::INT AS lead_source_2,
       (source_rank = 3)::INT AS lead_source_3, (source_rank = 4)::INT AS lead_source_4,
       (source_rank = 5)::INT AS lead_source_5
FROM current_state JOIN lead_source_ranks ON source = lower(coalesce(lead_source, 'unknown'))
