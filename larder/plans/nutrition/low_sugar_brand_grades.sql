SELECT brands_tags AS brand, nutriscore_grade, count(DISTINCT id) AS products
FROM brands_infos JOIN product_infos USING (id) JOIN nutritional_infos USING (id)
WHERE brands_tags IN (SELECT low_sugar.brand FROM ${low_sugar_brands} AS low_sugar)
GROUP BY ALL
