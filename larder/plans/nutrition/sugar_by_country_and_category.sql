WITH members AS (
    SELECT *, avg(sugars_100g) OVER (PARTITION BY category) AS overall
    FROM (SELECT DISTINCT id, category, sugars_100g FROM ${categorised_amounts})
    WHERE category IS NOT NULL AND sugars_100g IS NOT NULL
)
SELECT
    countries_fr AS country,
    category,
    count(*) AS products,
    avg(sugars_100g) AS avg_sugars,
    median(sugars_100g) AS median_sugars,
    any_value(overall) AS category_avg_sugars
FROM members JOIN (SELECT DISTINCT * FROM purchase_places WHERE countries_fr IS NOT NULL) USING (id)
GROUP BY countries_fr, category
