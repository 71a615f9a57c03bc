SELECT
    count(*) AS total_rows,
    sum((proteins_100g IS NULL)::INTEGER)::BIGINT AS missing_proteins,
    sum((sugars_100g IS NULL)::INTEGER)::BIGINT AS missing_sugars,
    sum((carbohydrates_100g IS NULL)::INTEGER)::BIGINT AS missing_carbohydrates,
    sum((energy_kcal_100g IS NULL)::INTEGER)::BIGINT AS missing_energy_kcal
FROM nutritional_values
