WITH files AS (
    SELECT
        file_id, names, count(line_no) AS data_lines,
        count(*) FILTER (len(fields) <> len(names)) AS ragged_lines,
        min(line_no) FILTER (len(fields) <> len(names)) AS first_ragged_line
    FROM ${dump_headers} LEFT JOIN ${dump_data_lines} USING (file_id, names)
    GROUP BY file_id, names
)
SELECT
    file_id, len(names)::INTEGER AS column_count, data_lines, ragged_lines, first_ragged_line,
    (len(names) - list_unique(names))::INTEGER AS name_clashes,
    (SELECT count(*) FROM ${layout_columns} WHERE NOT list_contains(names, column_name))::INTEGER AS missing_columns,
    ragged_lines = 0 AND name_clashes = 0 AND list_contains(names, 'code') AS loadable
FROM files
