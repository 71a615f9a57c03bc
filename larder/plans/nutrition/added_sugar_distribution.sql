SELECT
    category,
    count(*) AS known_count,
    count(*) FILTER (added_sugars = 0) AS zero_count,
    avg(added_sugars) AS avg_added_sugars,
    quantile_cont(added_sugars, 0.25) AS q1_added_sugars,
    quantile_cont(added_sugars, 0.5) AS median_added_sugars,
    quantile_cont(added_sugars, 0.75) AS q3_added_sugars
FROM ${added_sugars_by_category}
GROUP BY category
