-- How many rows each product takes in each table of the standard catalog, where it takes any.
SELECT table_name, id, product(CASE
    WHEN kind = 'list' THEN coalesce(list_unique(string_split(value, ',')), 0) ELSE 1
END)::BIGINT AS count
FROM ${dump_cells} JOIN ${layout_columns} USING (column_name, kind)
GROUP BY table_name, id
HAVING count > 0
