-- For each category, the labelled jobs by their probability of it to six decimals.
WITH scores AS (
  SELECT v1_category, unnest(['NoAction', 'Cold', 'Require Follow Up', 'Urgent']) AS category,
         unnest([prob_null, prob_cold, prob_followup, prob_urgent]) AS probability
  FROM labelled_scores
)
SELECT category, round(probability, 6)::DECIMAL(7, 6) AS threshold,
       v1_category = category AS is_positive
FROM scores
