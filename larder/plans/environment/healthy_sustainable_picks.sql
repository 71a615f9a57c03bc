SELECT
    categories_tags AS category,
    row_number() OVER (PARTITION BY categories_tags ORDER BY environmental_score_score DESC, id)::INTEGER AS rank,
    id,
    product_name,
    nutriscore_grade,
    environmental_score_score AS environmental_score
FROM (SELECT DISTINCT * FROM categories WHERE categories_tags IS NOT NULL)
JOIN product_infos USING (id)
JOIN nutritional_infos USING (id)
JOIN environmental_infos USING (id)
WHERE nutriscore_grade IN ('a', 'b') AND environmental_score_score IS NOT NULL
QUALIFY rank <= 3
