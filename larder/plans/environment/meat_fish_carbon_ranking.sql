SELECT
    row_number() OVER (ORDER BY carbon_footprint_from_meat_or_fish_100g DESC, id) AS rank,
    product_name,
    carbon_footprint_from_meat_or_fish_100g
FROM product_infos JOIN environmental_infos USING (id)
WHERE carbon_footprint_from_meat_or_fish_100g IS NOT NULL
