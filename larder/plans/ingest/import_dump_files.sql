WITH loaded AS (
    SELECT
        file_id, line_no,
        nullif(fields[list_position(names, 'code')], '') AS code,
        nullif(fields[list_position(names, 'product_name')], '') AS product_name,
        nullif(fields[list_position(names, 'brands_tags')], '') AS brands_tags,
        nullif(fields[list_position(names, 'energy_kcal_100g')], '') AS energy_kcal_100g,
        len(list_filter(fields, lambda field: field <> ''))::INTEGER AS filled_fields
    FROM ${dump_data_lines}
    WHERE file_id IN (SELECT file_id FROM ${validate_dump_files} WHERE loadable)
)
SELECT row_number() OVER (ORDER BY code NULLS LAST, file_id, line_no) AS id, * FROM loaded
