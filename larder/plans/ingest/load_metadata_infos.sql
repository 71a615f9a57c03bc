SELECT
    id,
    any_value(clean) FILTER (column_name = 'creator') AS creator,
    any_value(as_time) FILTER (column_name = 'created_datetime') AS created_datetime,
    any_value(as_time) FILTER (column_name = 'last_modified_datetime') AS last_modified_datetime,
    any_value(clean) FILTER (column_name = 'last_modified_by') AS last_modified_by,
    any_value(as_time) FILTER (column_name = 'last_updated_datetime') AS last_updated_datetime,
    any_value(as_time) FILTER (column_name = 'last_image_datetime') AS last_image_datetime
FROM ${dump_values}
GROUP BY id
