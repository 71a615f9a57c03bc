WITH members AS (
    SELECT id, categories_tags AS category, count(DISTINCT id) OVER (PARTITION BY categories_tags) AS size
    FROM categories JOIN product_infos USING (id)
    WHERE categories_tags IS NOT NULL
), holders AS (
    SELECT category, size, additives_tags AS additive, count(DISTINCT id) AS products
    FROM members JOIN additives USING (id)
    WHERE additives_tags IS NOT NULL
    GROUP BY ALL
)
SELECT
    category, row_number() OVER (PARTITION BY category ORDER BY products DESC, additive)::INTEGER AS rank,
    additive, products, products / size AS share
FROM holders
QUALIFY rank <= 3
