WITH labelled AS (
  SELECT * EXCLUDE (job_key, account_id, job_id, status, sent_quote_amount, v1_category)
  FROM build_feature_matrix WHERE target IS NOT NULL
), wide AS (
  SELECT nullif(corr(COLUMNS(* EXCLUDE (target)), target), 'nan'::DOUBLE) FROM labelled
)
SELECT feature, correlation,
       row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)::INT
         AS strength_rank,
       strength_rank <= 20 AS in_top_20
FROM wide UNPIVOT INCLUDE NULLS (correlation FOR feature IN (COLUMNS(*)))
