SELECT
    column_name,
    count(value) AS value_count,
    count(*) FILTER (trimmed <> value) AS changed_count,
    count(*) FILTER (trimmed = '' AND value <> '') AS emptied_count,
    count(DISTINCT value) AS distinct_before,
    count(DISTINCT trimmed) AS distinct_after
FROM ${dump_columns} LEFT JOIN ${dump_values} USING (column_name, kind)
WHERE kind IN ('text', 'list')
GROUP BY ALL
