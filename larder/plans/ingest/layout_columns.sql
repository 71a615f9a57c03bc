-- Every column of the standard catalog with its table.
SELECT column_name, kind, CASE
    WHEN column_name IN ('code', 'url', 'product_name', 'abbreviated_product_name', 'generic_name', 'owner',
        'image_url') THEN 'product_infos'
    WHEN column_name IN ('brands_tags', 'brand_owner') THEN 'brands_infos'
    WHEN column_name IN ('creator', 'last_modified_by') OR kind = 'time' THEN 'metadata_infos'
    WHEN regexp_matches(column_name, '^(nova|pnns)_') THEN 'nova_infos'
    WHEN regexp_matches(column_name, '^(environmental|carbon)_') THEN 'environmental_infos'
    WHEN starts_with(column_name, 'nutriscore_') THEN 'nutritional_infos'
    WHEN ends_with(column_name, '_100g') THEN 'nutritional_values'
    WHEN regexp_full_match(column_name,
        '(categories|origins|labels|ingredients|packaging|traces|additives|food_groups)_tags') THEN column_name[:-6]
    WHEN column_name = 'countries_fr' THEN 'purchase_places'
    WHEN column_name = 'ingredients_analysis_tags' THEN 'ingredients_anal'
    WHEN column_name = 'nutrient_levels_tags' THEN 'nutrient_tags'
    WHEN column_name = 'allergens' THEN 'allergens'
END AS table_name
FROM ${dump_columns}
WHERE table_name IS NOT NULL
