WITH latest AS (
  SELECT entity_type, account_id, arg_max(coalesce(amount, 0), entity_revision) AS amount
  FROM revision_amounts GROUP BY entity_type, account_id, own_id
)
SELECT account_id,
       sum(if(entity_type = 'invoice', amount, 0))::DECIMAL(28, 2) AS unpaid_invoice_amount,
       sum(if(entity_type = 'quote', amount, 0))::DECIMAL(28, 2) AS sent_quote_amount,
       sum(amount)::DECIMAL(28, 2) AS money_at_risk
FROM latest GROUP BY account_id
