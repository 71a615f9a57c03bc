SELECT
    barcode AS code, count(*) AS row_count,
    count(DISTINCT dump) AS distinct_rows, count(DISTINCT name) AS distinct_names
FROM (
    SELECT dump, trim(code, ' -;\*?.()~[]{}') AS barcode, nullif(trim(product_name, ' -;\*?.()~[]{}'), '') AS name
    FROM ${dump_as_read} AS dump
)
WHERE barcode <> ''
GROUP BY barcode
HAVING count(*) > 1
