WITH items AS (
    SELECT DISTINCT id, column_name, clean FROM ${dump_values}
    WHERE column_name IN ('categories_tags', 'allergens', 'traces_tags') AND clean <> ''
), members AS (
    SELECT id, clean AS category FROM items WHERE column_name = 'categories_tags'
), declared AS (
    SELECT id, clean AS allergen, bool_or(column_name = 'allergens') AS is_contained
    FROM items WHERE column_name <> 'categories_tags' GROUP BY id, clean
), totals AS (
    SELECT category, count(*) AS products, count(*) FILTER (id NOT IN (SELECT id FROM declared)) AS undeclared
    FROM members GROUP BY category
)
SELECT category, allergen, count(*) FILTER (is_contained) AS containing,
    count(*) FILTER (NOT is_contained) AS traces_only, products, undeclared, count(*) / products AS share
FROM members JOIN declared USING (id) JOIN totals USING (category)
GROUP BY category, allergen, products, undeclared
