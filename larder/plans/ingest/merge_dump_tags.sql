WITH winners AS (
    -- Of rows that tie on the edit, the greatest as read wins, null being lowest.
    SELECT id AS row_id, edit.code
    FROM ${load_product_infos} AS edit JOIN ${load_metadata_infos} USING (id)
    JOIN (SELECT id, list_transform([*COLUMNS(* EXCLUDE (id))], lambda x: coalesce(x, '')) AS cells
        FROM ${numbered_dump}) USING (id)
    WHERE code <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY code
        ORDER BY last_modified_datetime DESC NULLS LAST, url DESC NULLS LAST, product_name DESC NULLS LAST,
            abbreviated_product_name DESC NULLS LAST, generic_name DESC NULLS LAST, owner DESC NULLS LAST,
            image_url DESC NULLS LAST, cells DESC)
), refreshed AS (
    SELECT id, row_id FROM ${merge_dump_updates} JOIN winners USING (code)
), stored AS (
    SELECT table_name, id, key AS column_name, if(type = 'VARCHAR', value ->> '$', NULL) AS text_value,
        if(type = 'VARCHAR', NULL, value::DOUBLE) AS number_value
    FROM (SELECT table_name, id, unnest(json_keys(content)) AS key, unnest(json_extract(content, '$.*')) AS value,
        unnest(json_type(content, '$.*')) AS type FROM ${stored_rows})
    WHERE table_name <> 'product_infos' AND key <> 'id' AND type <> 'NULL'
)
SELECT * FROM stored ANTI JOIN refreshed USING (id)
UNION ALL
-- A single value is repeated on each of the rows that a list beside it gives.
SELECT table_name, refreshed.id, column_name, if(kind = 'number', NULL, clean) AS text_value, as_number
FROM (
    SELECT *, unnest(range(if(kind = 'list', 1, count)))
    FROM ${dump_values} JOIN ${layout_columns} USING (column_name, kind) JOIN ${layout_rows} USING (table_name, id)
) AS cells JOIN refreshed ON row_id = cells.id
WHERE (text_value IS NOT NULL OR as_number IS NOT NULL) AND table_name IN ('nutritional_infos', 'environmental_infos',
    'nutritional_values', 'brands_infos', 'categories', 'origins', 'purchase_places', 'ingredients', 'additives')
