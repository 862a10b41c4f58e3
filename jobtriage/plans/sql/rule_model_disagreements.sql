SELECT account_id, job_id, v1_category, predicted_category,
       predicted.target - labelled_scores.target AS steps_apart, confidence, money_at_risk
FROM labelled_scores JOIN categories AS predicted ON category = predicted_category
WHERE v1_category != predicted_category
