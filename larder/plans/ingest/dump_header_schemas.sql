SELECT *, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS clashes
FROM (
    SELECT
        file_id, generate_subscripts(names, 1)::INTEGER AS field_no,
        unnest(raw_names) AS raw_name, unnest(names) AS column_name
    FROM ${dump_headers}
)
