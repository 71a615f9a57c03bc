SELECT countries_fr, sugars_100g
FROM purchase_places JOIN product_infos USING (id) JOIN nutritional_values USING (id)
ORDER BY id, countries_fr NULLS LAST
LIMIT 100
