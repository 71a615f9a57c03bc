-- What the tag table holds once the whole dump has arrived.
SELECT code, column_name, clean AS tag
FROM ${dump_values} JOIN ${layout_columns} USING (column_name, kind) JOIN ${load_product_infos} USING (id)
WHERE kind = 'list'
