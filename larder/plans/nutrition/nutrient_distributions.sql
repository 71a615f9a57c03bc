SELECT
    nutrient,
    count(amount) AS known_count,
    count(*) - count(amount) AS missing_count,
    avg(amount) AS avg_amount,
    min(amount) AS min_amount,
    quantile_cont(amount, 0.25) AS q1_amount,
    quantile_cont(amount, 0.5) AS median_amount,
    quantile_cont(amount, 0.75) AS q3_amount,
    max(amount) AS max_amount
FROM nutritional_values UNPIVOT INCLUDE NULLS (amount FOR nutrient IN (COLUMNS(* EXCLUDE (id))))
GROUP BY nutrient
