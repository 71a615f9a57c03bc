SELECT
    carbon_footprint_from_meat_or_fish_100g IS NOT NULL AS has_meat_or_fish,
    count(*) AS products,
    count(carbon_footprint_100g) AS with_footprint,
    avg(carbon_footprint_100g) AS avg_footprint,
    median(carbon_footprint_100g) AS median_footprint,
    avg(environmental_score_score) AS avg_score
FROM product_infos JOIN environmental_infos USING (id)
GROUP BY ALL
