-- The running counts once the whole dump has arrived.
SELECT *
FROM ${profile_clean_values}
WHERE column_name IN (
    'additives_tags', 'ingredients_tags', 'origins_tags', 'nutriscore_grade', 'environmental_score_grade')
