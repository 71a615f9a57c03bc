SELECT countries_fr AS country, avg(sugars_100g) AS avg_sugars
FROM purchase_places JOIN product_infos USING (id) JOIN nutritional_values USING (id)
WHERE sugars_100g IS NOT NULL
GROUP BY ALL
ORDER BY avg_sugars DESC, country NULLS LAST
