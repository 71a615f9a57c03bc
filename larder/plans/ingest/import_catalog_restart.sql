SELECT
    table_name,
    coalesce(sum(count), 0)::BIGINT AS row_count,
    count(id) AS product_count,
    coalesce(sum(id * count), 0)::BIGINT AS id_sum
FROM (SELECT DISTINCT table_name FROM ${layout_columns})
LEFT JOIN ${layout_rows} USING (table_name)
GROUP BY table_name
