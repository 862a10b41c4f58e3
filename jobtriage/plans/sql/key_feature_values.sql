-- The non-null values of the key features of every labelled job.
WITH labelled AS (
  SELECT v1_category AS category, age_days::DOUBLE AS days_since_created,
         days_since_last_activity::DOUBLE AS days_since_last_activity,
         total_entity_count::DOUBLE AS total_entity_count, money_at_risk::DOUBLE AS money_at_risk,
         fe_total_action_count::DOUBLE AS fe_total_action_count
  FROM current_state
  JOIN usable_labels USING (account_id, job_id)
  JOIN job_engagement_features USING (account_id, job_id)
)
SELECT * FROM labelled UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (category))))
