WITH held AS (
    SELECT id, tag, count(*) OVER (PARTITION BY tag) AS holders
    FROM (SELECT DISTINCT id, ingredients_tags AS tag FROM ingredients WHERE ingredients_tags <> '')
)
SELECT
    a.tag AS ingredient_a,
    b.tag AS ingredient_b,
    count(*) AS products,
    count(*) * (SELECT count(DISTINCT id) FROM held) / (a.holders * b.holders) AS lift
FROM held AS a JOIN held AS b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.holders, b.holders
HAVING count(*) >= 5
