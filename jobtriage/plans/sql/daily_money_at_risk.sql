WITH days AS (
  SELECT DATE '2026-03-23' - back::INT AS as_of_date FROM range(365) AS offsets(back)
), known AS (
  SELECT as_of_date, entity_type, arg_max(coalesce(amount, 0), entity_revision) AS amount
  FROM days JOIN revision_amounts ON loaded_ts < as_of_date
  GROUP BY as_of_date, entity_type, account_id, own_id
)
SELECT as_of_date,
       sum(if(entity_type = 'invoice', amount, 0))::DECIMAL(28, 2) AS unpaid_invoice_amount,
       sum(if(entity_type = 'quote', amount, 0))::DECIMAL(28, 2) AS sent_quote_amount,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS money_at_risk
FROM days LEFT JOIN known USING (as_of_date)
GROUP BY as_of_date
