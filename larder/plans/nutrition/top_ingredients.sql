SELECT ingredients_tags AS ingredient, count(*) AS count
FROM ingredients
WHERE ingredients_tags IS NOT NULL
GROUP BY ALL
ORDER BY count DESC, ingredient
LIMIT 10
