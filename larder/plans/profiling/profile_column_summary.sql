WITH totals AS (
    SELECT
        column_name, count(value) AS filled_count, count(id) - count(value) AS null_count,
        count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length
    FROM ${dump_columns} LEFT JOIN ${dump_cells} USING (column_name)
    GROUP BY ALL
), most_frequent AS (
    SELECT column_name, value AS top_value, count AS top_count
    FROM ${profile_raw_values}
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) = 1
)
SELECT * FROM totals LEFT JOIN most_frequent USING (column_name)
