SELECT
    row_number() OVER (ORDER BY environmental_score_score DESC, id) AS rank,
    product_name,
    environmental_score_score AS environmental_score,
    carbon_footprint_100g AS carbon_footprint
FROM product_infos JOIN environmental_infos USING (id)
WHERE environmental_score_score IS NOT NULL
QUALIFY rank <= 10
