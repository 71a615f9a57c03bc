SELECT id, nutrient, 'out_of_range' AS rule, amount
FROM nutritional_values UNPIVOT (amount FOR nutrient IN (
    fat_100g, saturated_fat_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g, salt_100g,
    energy_kcal_100g))
WHERE amount NOT BETWEEN 0 AND if(nutrient = 'energy_kcal_100g', 900, 100)
UNION ALL
SELECT id, 'sugars_100g', 'exceeds_total', sugars_100g FROM nutritional_values WHERE sugars_100g > carbohydrates_100g
UNION ALL
SELECT id, 'saturated_fat_100g', 'exceeds_total', saturated_fat_100g
FROM nutritional_values
WHERE saturated_fat_100g > fat_100g
