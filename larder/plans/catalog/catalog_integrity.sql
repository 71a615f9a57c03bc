SELECT
    table_name,
    row_count,
    count(DISTINCT entry.id) AS product_count,
    row_count - count(product.id) AS orphan_rows,
    (SELECT count(*) FROM product_infos) - count(DISTINCT product.id) AS uncovered_products,
    row_count - count(DISTINCT content) AS repeated_rows
FROM ${table_row_counts}
LEFT JOIN ${stored_rows} AS entry USING (table_name)
LEFT JOIN product_infos AS product ON entry.id = product.id
WHERE table_name <> 'product_infos'
GROUP BY table_name, row_count
