WITH texts AS (
    SELECT 'product_infos' AS table_name, column_name, text
    FROM product_infos UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL SELECT 'nutritional_infos', 'nutriscore_grade', nutriscore_grade FROM nutritional_infos
    UNION ALL SELECT 'environmental_infos', 'environmental_score_grade', environmental_score_grade
        FROM environmental_infos
    UNION ALL SELECT 'brands_infos', 'brands_tags', brands_tags FROM brands_infos
    UNION ALL SELECT 'brands_infos', 'brand_owner', brand_owner FROM brands_infos
    UNION ALL SELECT 'categories', 'categories_tags', categories_tags FROM categories
    UNION ALL SELECT 'origins', 'origins_tags', origins_tags FROM origins
    UNION ALL SELECT 'purchase_places', 'countries_fr', countries_fr FROM purchase_places
    UNION ALL SELECT 'ingredients', 'ingredients_tags', ingredients_tags FROM ingredients
    UNION ALL SELECT 'additives', 'additives_tags', additives_tags FROM additives
), numbers AS (
    SELECT 'nutritional_values' AS table_name, column_name, number
    FROM nutritional_values UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL SELECT 'environmental_infos', column_name, number
    FROM environmental_infos UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS('_(score|100g)$')))
    UNION ALL SELECT 'nutritional_infos', 'nutriscore_score', nutriscore_score FROM nutritional_infos
)
SELECT
    table_name, column_name, count(*) AS row_count,
    count(*) - count(text) - count(number) AS null_count,
    count(*) FILTER (text = '') AS empty_count,
    coalesce(sum(length(text)), 0)::BIGINT AS char_count,
    max(number) AS max_number
FROM (FROM texts UNION ALL BY NAME FROM numbers)
GROUP BY ALL
