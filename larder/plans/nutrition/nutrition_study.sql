SELECT 'macronutrients_by_category' AS analysis, count(*) AS row_count, sum(median_fat) AS total
FROM ${macronutrients_by_category}
UNION ALL SELECT 'top_additives', count(*), sum(count) FROM ${top_additives}
UNION ALL SELECT 'country_sugar_sample', count(*), sum(sugars_100g) FROM ${country_sugar_sample}
UNION ALL SELECT 'mean_sugar_by_country', count(*), sum(avg_sugars) FROM ${mean_sugar_by_country}
UNION ALL SELECT 'added_sugars_by_category', count(*), sum(added_sugars) FROM ${added_sugars_by_category}
UNION ALL SELECT 'top_ingredients', count(*), sum(count) FROM ${top_ingredients}
UNION ALL SELECT 'brands_under_sugar_cap', count(*), sum(avg_sugars) FROM ${brands_under_sugar_cap}
UNION ALL SELECT 'brand_nutriscores', count(*), sum(nutriscore_score) FROM ${brand_nutriscores}
UNION ALL SELECT 'nutrient_rich_products', count(*), sum(iron_content) FROM ${nutrient_rich_products}
UNION ALL SELECT 'nutrient_correlation_matrix', count(*), sum(r) FROM ${nutrient_correlation_matrix}
UNION ALL SELECT 'missing_nutrient_counts', count(*), sum(missing_sugars) FROM ${missing_nutrient_counts}
