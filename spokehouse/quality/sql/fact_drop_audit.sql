SELECT created_date, outcome, count(*) AS n_statements, sum(bicycle_available)::BIGINT AS bikes
FROM $statement_outcomes
GROUP BY ALL
