-- The brands whose mean sugar content is at most 10 g, with their total in whole units of 1e-10 g.
SELECT brands_tags AS brand, count(*) AS amounts, sum((sugars_100g::DECIMAL(27, 10) * 10000000000)::HUGEINT) AS total
FROM brands_infos JOIN product_infos USING (id) JOIN nutritional_values USING (id)
WHERE sugars_100g IS NOT NULL
GROUP BY brands_tags
HAVING total <= amounts::HUGEINT * 10 * 10000000000
