SELECT nutriscore_grade, count(*) AS products, avg(fiber_100g) AS avg_fiber
FROM product_infos
JOIN nutritional_infos USING (id)
JOIN nutritional_values USING (id)
JOIN (SELECT DISTINCT id FROM purchase_places WHERE countries_fr = 'France') USING (id)
WHERE fiber_100g >= 3
GROUP BY ALL
