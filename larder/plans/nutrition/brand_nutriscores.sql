SELECT brands_tags AS brand, product_name AS product, nutriscore_grade, nutriscore_score
FROM brands_infos JOIN product_infos USING (id) JOIN nutritional_infos USING (id)
WHERE brands_tags IN ('tavrelune', '3-plomvik', 'ozkaret')
