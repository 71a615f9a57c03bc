WITH rich AS (
    SELECT category, product_name, iron_100g AS iron_content FROM ${categorised_amounts} WHERE iron_100g > 5
)
SELECT *
FROM rich
WHERE category IN (SELECT category FROM rich GROUP BY category ORDER BY count(*) DESC, category NULLS LAST LIMIT 10)
ORDER BY category, iron_content DESC
