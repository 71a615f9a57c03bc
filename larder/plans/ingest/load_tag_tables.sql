SELECT table_name, id, clean AS tag
FROM ${dump_values} JOIN ${layout_columns} USING (column_name, kind)
WHERE kind = 'list' AND table_name <> 'brands_infos'
