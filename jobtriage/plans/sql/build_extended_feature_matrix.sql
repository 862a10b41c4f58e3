WITH extras AS (
  SELECT account_id, job_id,
         coalesce(days_since_invoice_sent, median(days_since_invoice_sent) OVER ())
           AS days_since_invoice_sent,
         (sign(quote_count) + sign(invoice_count) + sign(appointment_count)
          + sign(estimate_count))::DOUBLE AS entity_kind_count,
         coalesce(COLUMNS('^fe_.*_count'), 0)::DOUBLE
  FROM current_state LEFT JOIN action_category_pivot USING (account_id)
)
SELECT matrix.* EXCLUDE (sent_quote_amount, v1_category, target),
       extras.* EXCLUDE (account_id, job_id, fe_other_count), sent_quote_amount, v1_category, target
FROM build_feature_matrix AS matrix JOIN extras USING (account_id, job_id)
