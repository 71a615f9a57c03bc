-- One row per cell or distinct list item: as read, trimmed, filled and typed.
SELECT
    *,
    trim(value, if(kind IN ('text', 'list'), ' -;\*?.()~[]{}', ' ')) AS trimmed,
    CASE
        WHEN trimmed = '' AND regexp_matches(column_name, '_grade$|^pnns_groups_') THEN 'unknown'
        WHEN trimmed = '' AND column_name = 'no_nutrition_data' THEN 'null'
        ELSE trimmed
    END AS clean,
    CASE WHEN kind = 'number' AND regexp_full_match(trimmed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(trimmed AS DOUBLE)) THEN try_cast(trimmed AS DOUBLE) END AS as_number,
    CASE WHEN kind = 'integer' AND regexp_full_match(trimmed, '[+-]?[0-9]+')
        THEN try_cast(trimmed AS INTEGER) END AS as_integer,
    CASE WHEN kind = 'time' AND strftime(try_strptime(trimmed, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = trimmed
        THEN try_strptime(trimmed, '%Y-%m-%dT%H:%M:%SZ') END AS as_time
FROM (
    SELECT id, column_name, kind, unnest(if(kind = 'list', list_distinct(string_split(value, ',')), [value])) AS value
    FROM ${dump_cells}
)
