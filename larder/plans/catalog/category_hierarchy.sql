WITH RECURSIVE held AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS products
    FROM (SELECT DISTINCT id, categories_tags AS category FROM categories WHERE categories_tags <> '')
), parents AS (
    SELECT narrow.category, broad.category AS parent, count(*) AS shared_products
    FROM held AS narrow JOIN held AS broad USING (id)
    WHERE broad.products > narrow.products
    GROUP BY narrow.category, narrow.products, broad.category, broad.products
    HAVING 10 * count(*) >= 9 * narrow.products
    QUALIFY 1 = row_number() OVER (PARTITION BY narrow.category ORDER BY broad.products, broad.category)
), tree AS (
    SELECT DISTINCT category, 0 AS depth, category AS root FROM held ANTI JOIN parents USING (category)
    UNION ALL
    SELECT parents.category, depth + 1, root FROM tree JOIN parents ON parent = tree.category
)
SELECT category, products, parent, shared_products, depth, root
FROM (SELECT DISTINCT category, products FROM held) JOIN tree USING (category) LEFT JOIN parents USING (category)
