-- A value appears once for each combination of the values of its table's other columns.
WITH cells AS (
    SELECT table_name, id, column_name, CASE
        WHEN kind = 'list' OR column_name = 'code' THEN coalesce(list_distinct(string_split(value, ',')), [])
        ELSE [value]
    END AS items
    FROM ${dump_cells} JOIN ${layout_columns} USING (column_name, kind)
), counted AS (
    SELECT *, product(len(items)) OVER (PARTITION BY table_name, id)::BIGINT // greatest(len(items), 1) AS copies
    FROM cells
), trimmed AS (
    SELECT table_name, id, column_name, copies, trim(unnest(items), ' -;\*?.()~[]{}') AS item FROM counted
)
SELECT table_name, id, column_name,
    if(item = '' AND regexp_matches(column_name, '_grade$|^pnns_groups_'), 'unknown', item) AS value
FROM (SELECT *, unnest(range(copies)) FROM trimmed)
WHERE item IS NOT NULL
