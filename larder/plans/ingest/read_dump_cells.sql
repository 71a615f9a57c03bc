SELECT *
FROM (
    SELECT
        file_id, line_no, generate_subscripts(fields, 1)::INTEGER AS field_no,
        unnest(names) AS column_name, unnest(fields) AS value
    FROM ${dump_data_lines}
    WHERE len(fields) = len(names)
)
WHERE value <> ''
