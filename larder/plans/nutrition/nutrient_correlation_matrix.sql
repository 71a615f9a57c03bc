WITH complete AS (
    SELECT id, fat_100g, carbohydrates_100g, proteins_100g, fiber_100g, salt_100g, sugars_100g, energy_kcal_100g
    FROM nutritional_values
    WHERE fat_100g + carbohydrates_100g + proteins_100g + fiber_100g + salt_100g + sugars_100g + energy_kcal_100g
        IS NOT NULL
), cells AS (
    FROM complete UNPIVOT (amount FOR nutrient IN (COLUMNS(* EXCLUDE (id))))
)
SELECT
    a.nutrient AS x,
    b.nutrient AS y,
    CASE WHEN count(DISTINCT a.amount) > 1 AND count(DISTINCT b.amount) > 1 THEN corr(a.amount, b.amount) END AS r
FROM cells AS a JOIN cells AS b USING (id)
GROUP BY ALL
