WITH tags AS (
    SELECT id, 'brands' AS list, brands_tags AS tag FROM brands_infos
    UNION SELECT id, 'categories', categories_tags FROM categories
    UNION SELECT id, 'origins', origins_tags FROM origins
    UNION SELECT id, 'countries', countries_fr FROM purchase_places
    UNION SELECT id, 'ingredients', ingredients_tags FROM ingredients
    UNION SELECT id, 'additives', additives_tags FROM additives
), lists AS (
    PIVOT (FROM tags WHERE tag <> '')
    ON list IN ('brands', 'categories', 'origins', 'countries', 'ingredients', 'additives')
    USING string_agg(tag, ',' ORDER BY tag)
    GROUP BY id
)
SELECT
    id, code, product_name, nutriscore_grade, environmental_score_grade, energy_kcal_100g, sugars_100g,
    lists.* EXCLUDE (id)
FROM product_infos
LEFT JOIN nutritional_infos USING (id)
LEFT JOIN environmental_infos USING (id)
LEFT JOIN nutritional_values USING (id)
LEFT JOIN lists USING (id)
