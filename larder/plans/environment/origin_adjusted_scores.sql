WITH products AS (
    SELECT id, environmental_score_score AS score FROM environmental_infos JOIN product_infos USING (id)
), scored AS (
    SELECT DISTINCT id, categories_tags, score FROM categories JOIN products USING (id)
    WHERE categories_tags <> '' AND score IS NOT NULL
), expectations AS (
    SELECT id, avg(mean) AS expected
    FROM (SELECT id, avg(score) OVER (PARTITION BY categories_tags) AS mean FROM scored)
    GROUP BY id
)
SELECT origin, count(*) AS products, count(score) AS scored, count(expected) AS comparable, avg(score) AS avg_score,
    avg(score) FILTER (expected IS NOT NULL) AS comparable_score, avg(expected) AS expected_score
FROM (SELECT DISTINCT id, origins_tags AS origin FROM origins WHERE origins_tags <> '')
JOIN products USING (id) LEFT JOIN expectations USING (id)
GROUP BY origin
