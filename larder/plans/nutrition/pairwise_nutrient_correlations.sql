WITH cells AS (FROM nutritional_values UNPIVOT (amount FOR nutrient IN (COLUMNS(* EXCLUDE (id)))))
SELECT
    a.nutrient AS x,
    b.nutrient AS y,
    count(*) AS products,
    CASE WHEN count(DISTINCT a.amount) > 1 AND count(DISTINCT b.amount) > 1 THEN corr(a.amount, b.amount) END AS r
FROM cells AS a JOIN cells AS b ON a.id = b.id AND a.nutrient < b.nutrient
GROUP BY ALL
HAVING count(*) >= 30
