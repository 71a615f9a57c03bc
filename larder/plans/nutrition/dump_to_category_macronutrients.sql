SELECT
    tag AS category,
    avg(fat_100g) AS avg_fat,
    avg(carbohydrates_100g) AS avg_carbohydrates,
    avg(proteins_100g) AS avg_proteins,
    median(fat_100g) AS median_fat,
    median(carbohydrates_100g) AS median_carbohydrates,
    median(proteins_100g) AS median_proteins
FROM ${load_tag_tables} JOIN ${load_nutritional_values} USING (id)
WHERE table_name = 'categories'
GROUP BY tag
