SELECT table_name, count(id) AS row_count
FROM unnest([
    'product_infos', 'nutritional_infos', 'environmental_infos', 'nutritional_values', 'brands_infos',
    'categories', 'origins', 'purchase_places', 'ingredients', 'additives']) AS stored_tables(table_name)
LEFT JOIN ${stored_rows} USING (table_name)
GROUP BY ALL
