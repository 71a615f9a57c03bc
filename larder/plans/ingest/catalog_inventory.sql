-- What an import reports. A value outside a list appears on each of its product's rows.
WITH filled AS (
    SELECT column_name, if(kind = 'list', 1, count) AS copies, if(kind IN ('text', 'list'), length(clean), 0) AS chars
    FROM ${dump_values}
    JOIN ${layout_columns} USING (column_name, kind)
    JOIN ${layout_rows} USING (table_name, id)
    WHERE if(kind IN ('text', 'list'), clean, coalesce(as_number::TEXT, as_integer::TEXT, as_time::TEXT)) IS NOT NULL
)
SELECT
    table_name, column_name, row_count, product_count,
    coalesce(sum(copies), 0)::BIGINT AS filled_count,
    coalesce(sum(copies * chars), 0)::BIGINT AS char_count
FROM ${layout_columns}
JOIN ${import_catalog_restart} USING (table_name)
LEFT JOIN filled USING (column_name)
GROUP BY ALL
