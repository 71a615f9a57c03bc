WITH subjects AS (
    SELECT unnest(['profile_raw_values', 'profile_clean_values', 'profile_multivalued']) AS profile,
        column_name AS subject
    FROM ${dump_columns}
    UNION
    SELECT 'profile_table_fanout', table_name FROM ${layout_columns}
), counts (profile, subject, value, id, count) AS (
    SELECT 'profile_raw_values', column_name, value, NULL::BIGINT, count FROM ${profile_raw_values}
    UNION ALL SELECT 'profile_clean_values', column_name, value, NULL, count FROM ${profile_clean_values}
    UNION ALL SELECT 'profile_multivalued', column_name, NULL, id, count FROM ${profile_multivalued}
    UNION ALL SELECT 'profile_table_fanout', table_name, NULL, id, count FROM ${profile_table_fanout}
)
SELECT profile, subject, value, id, coalesce(count, 0) AS count FROM subjects LEFT JOIN counts USING (profile, subject)
