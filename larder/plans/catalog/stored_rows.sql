-- Every row of the stored tables, with its content as one text.
SELECT 'product_infos' AS table_name, id, to_json(t)::TEXT AS content FROM product_infos AS t
UNION ALL SELECT 'nutritional_infos', id, to_json(t)::TEXT FROM nutritional_infos AS t
UNION ALL SELECT 'environmental_infos', id, to_json(t)::TEXT FROM environmental_infos AS t
UNION ALL SELECT 'nutritional_values', id, to_json(t)::TEXT FROM nutritional_values AS t
UNION ALL SELECT 'brands_infos', id, to_json(t)::TEXT FROM brands_infos AS t
UNION ALL SELECT 'categories', id, to_json(t)::TEXT FROM categories AS t
UNION ALL SELECT 'origins', id, to_json(t)::TEXT FROM origins AS t
UNION ALL SELECT 'purchase_places', id, to_json(t)::TEXT FROM purchase_places AS t
UNION ALL SELECT 'ingredients', id, to_json(t)::TEXT FROM ingredients AS t
UNION ALL SELECT 'additives', id, to_json(t)::TEXT FROM additives AS t
