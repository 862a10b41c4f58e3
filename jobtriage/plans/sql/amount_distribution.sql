SELECT entity_type, count(amount) AS amounts, avg(amount) AS mean_total, min(amount) AS min_total,
       quantile_cont(amount::DOUBLE, 0.25) AS p25, quantile_cont(amount::DOUBLE, 0.5) AS p50,
       quantile_cont(amount::DOUBLE, 0.75) AS p75, max(amount) AS max_total
FROM unnest(['quote', 'invoice']) AS kinds(entity_type) LEFT JOIN current_children USING (entity_type)
GROUP BY ALL
