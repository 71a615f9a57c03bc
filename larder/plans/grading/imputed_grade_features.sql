SELECT
    id, product_name, nutriscore_grade, role,
    coalesce(COLUMNS('_100g$'), avg(COLUMNS('_100g$')) FILTER (role = 'labelled') OVER ())
FROM ${graded_products}
WHERE role <> 'dropped'
