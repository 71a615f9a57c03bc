-- Each category mention with its product's name and nutrients.
SELECT categories_tags AS category, product_name, nutritional_values.*
FROM categories JOIN product_infos USING (id) JOIN nutritional_values USING (id)
