-- One row per product and dump column, as read.
SELECT id, column_name, kind, value
FROM (FROM ${numbered_dump} UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id)))))
JOIN ${dump_columns} USING (column_name)
