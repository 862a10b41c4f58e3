-- The feature matrix and the target in long form.
SELECT * FROM (SELECT * EXCLUDE (job_key, status, sent_quote_amount, v1_category)
               FROM build_feature_matrix)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (account_id, job_id))))
