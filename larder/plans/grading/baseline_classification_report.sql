WITH guesses AS (
    SELECT nutriscore_grade AS truth, CASE
        WHEN energy_kcal_100g IS NULL THEN 'c'
        WHEN energy_kcal_100g < 100 THEN 'a'
        WHEN energy_kcal_100g < 200 THEN 'b'
        WHEN energy_kcal_100g < 300 THEN 'c'
        ELSE 'd'
    END AS guess
    FROM ${graded_products}
    WHERE role = 'labelled'
), classes AS (
    SELECT
        label,
        coalesce(avg((truth = guess)::INTEGER) FILTER (guess = label), 0) AS p,
        coalesce(avg((truth = guess)::INTEGER) FILTER (truth = label), 0) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1,
        count(*) FILTER (truth = label) AS n
    FROM (SELECT truth AS label FROM guesses UNION SELECT guess FROM guesses)
    JOIN guesses ON label IN (truth, guess)
    GROUP BY label
)
SELECT label, p AS "precision", r AS recall, f1 AS f1_score, n AS support FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(n)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f1 * n) / sum(n), sum(n)::BIGINT FROM classes
UNION ALL
SELECT 'accuracy', correct, correct, correct, n
FROM (SELECT avg((truth = guess)::INTEGER) AS correct, count(*) AS n FROM guesses)
