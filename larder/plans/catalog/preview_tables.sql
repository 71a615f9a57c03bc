WITH products AS (
    SELECT row_number() OVER (ORDER BY t) AS row_no, * FROM product_infos AS t QUALIFY row_no <= 5
), brands AS (
    SELECT row_number() OVER (ORDER BY t) AS row_no, * FROM brands_infos AS t QUALIFY row_no <= 5
), amounts AS (
    SELECT row_number() OVER (ORDER BY t) AS row_no, * FROM nutritional_values AS t QUALIFY row_no <= 5
)
SELECT
    'product_infos' AS table_name, row_no::INTEGER AS row_no, column_name, id,
    value AS text_value, NULL::DOUBLE AS number_value
FROM products UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, id))))
UNION ALL
SELECT 'brands_infos', row_no::INTEGER, column_name, id, value, NULL
FROM brands UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, id))))
UNION ALL
SELECT 'nutritional_values', row_no::INTEGER, column_name, id, NULL, value
FROM amounts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, id))))
