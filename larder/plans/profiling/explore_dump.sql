WITH subjects AS (
    SELECT unnest(['raw_values', 'clean_values', 'multivalued']) AS profile, column_name AS subject
    FROM ${dump_columns}
    UNION
    SELECT 'table_fanout', table_name FROM ${layout_columns}
), counts AS (
    SELECT 'raw_values' AS profile, column_name AS subject, count FROM ${profile_raw_values}
    UNION ALL SELECT 'clean_values', column_name, count FROM ${profile_clean_values}
    UNION ALL SELECT 'multivalued', column_name, count FROM ${profile_multivalued}
    UNION ALL SELECT 'table_fanout', table_name, count FROM ${profile_table_fanout}
)
SELECT profile, subject, count(count) AS entries, coalesce(sum(count), 0)::BIGINT AS total
FROM subjects LEFT JOIN counts USING (profile, subject)
GROUP BY ALL
