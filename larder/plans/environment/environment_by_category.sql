SELECT
    categories_tags AS category,
    count(*) AS products,
    count(environmental_score_score) AS scored,
    avg(environmental_score_score) AS avg_score,
    median(environmental_score_score) AS median_score,
    avg(carbon_footprint_100g) AS avg_footprint
FROM (SELECT DISTINCT * FROM categories WHERE categories_tags IS NOT NULL)
JOIN product_infos USING (id)
JOIN environmental_infos USING (id)
GROUP BY ALL
