SELECT column_name, value, count(*) AS count
FROM ${dump_values}
WHERE kind NOT IN ('text', 'list') AND value IS NOT NULL
    AND as_number IS NULL AND as_integer IS NULL AND as_time IS NULL
GROUP BY ALL
