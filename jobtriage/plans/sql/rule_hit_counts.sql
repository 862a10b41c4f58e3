SELECT number::INT AS rule_number,
       CASE WHEN number BETWEEN 4 AND 8 THEN 'Urgent'
            WHEN number BETWEEN 9 AND 15 THEN 'Require Follow Up'
            WHEN number BETWEEN 16 AND 17 THEN 'Cold'
            ELSE 'NoAction' END AS category,
       count(job_id) AS jobs, count(DISTINCT account_id) AS accounts,
       coalesce(sum(v1_money_at_risk), 0)::DECIMAL(28, 2) AS money_at_risk,
       jobs / nullif(sum(jobs) OVER (), 0) AS share
FROM range(1, 20) AS rules(number) LEFT JOIN rule_labels ON rule_labels.rule_number = number
GROUP BY number
