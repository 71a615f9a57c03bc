-- The products that the grade model can see, with what it does with each.
SELECT
    id, product_name, nutriscore_grade,
    CASE
        WHEN nutriscore_grade IS NULL THEN 'unlabelled'
        WHEN nutriscore_grade IN ('a', 'b', 'c', 'd', 'e') THEN 'labelled'
        ELSE 'dropped'
    END AS role,
    proteins_100g, sugars_100g, carbohydrates_100g, energy_kcal_100g, fat_100g, fiber_100g, saturated_fat_100g,
    salt_100g
FROM product_infos JOIN nutritional_infos USING (id) JOIN nutritional_values USING (id)
