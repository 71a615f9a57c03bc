WITH tags AS (
    FROM ${load_tag_tables} UNION ALL SELECT 'brands', id, brands_tags FROM ${load_brands_infos}
), tagged AS MATERIALIZED (
    SELECT table_name, tag, product_name, nutriscore_grade, nutriscore_score, environmental_score_grade, salt_100g,
        calcium_100g
    FROM tags JOIN ${load_product_infos} USING (id) JOIN ${load_score_tables} USING (id)
    JOIN ${load_nutritional_values} USING (id)
), rich AS (
    FROM tagged WHERE table_name = 'categories' AND calcium_100g > 0.1
)
SELECT 'brand_nutriscores' AS analysis, tag AS subject, product_name, nutriscore_grade AS grade,
    nutriscore_score AS value
FROM tagged WHERE table_name = 'brands' AND tag IN ('quorvane', 'ozkaret')
UNION ALL
SELECT 'mean_sugar_by_country', tag, NULL, NULL, avg(salt_100g)
FROM tagged WHERE table_name = 'purchase_places' AND salt_100g IS NOT NULL GROUP BY tag
UNION ALL
SELECT 'nutrient_rich_products', tag, product_name, NULL, calcium_100g
FROM rich WHERE tag IN (SELECT tag FROM rich GROUP BY tag ORDER BY count(*) DESC, tag NULLS LAST LIMIT 12)
UNION ALL
SELECT 'environmental_grades_by_origin', tag, product_name, environmental_score_grade, NULL
FROM tagged WHERE table_name = 'origins' AND tag IN ('en:spain', 'en:germany', 'en:italy')
