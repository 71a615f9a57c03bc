SELECT
    category, nutrient,
    row_number() OVER (PARTITION BY category, nutrient ORDER BY amount DESC, id)::INTEGER AS rank,
    id, product_name, amount
FROM (SELECT DISTINCT category, id, product_name, iron_100g, calcium_100g FROM ${categorised_amounts})
UNPIVOT (amount FOR nutrient IN (iron_100g, calcium_100g))
WHERE category IS NOT NULL AND amount > 0 AND amount <= 100
QUALIFY rank <= 5
