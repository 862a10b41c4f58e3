SELECT account_id, quote_id, job_id, total,
       (lower(quote_status) IN ('draft', 'created')) IS TRUE AS is_draft,
       (lower(quote_status) IN ('sent', 'issued')) IS TRUE AS is_sent,
       (lower(quote_status) IN ('sent', 'issued', 'approved', 'rejected')) IS TRUE AS was_sent,
       is_approved IS TRUE AS is_approved,
       is_sent AND is_approved IS NOT TRUE AS is_at_risk,
       is_at_risk AND is_deleted IS NOT TRUE AS is_open
FROM current_quotes
