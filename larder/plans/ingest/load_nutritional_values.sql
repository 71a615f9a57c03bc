SELECT id, CASE
    WHEN regexp_full_match(COLUMNS(* EXCLUDE (id)), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(COLUMNS(* EXCLUDE (id)) AS DOUBLE))
    THEN try_cast(COLUMNS(* EXCLUDE (id)) AS DOUBLE)
END
FROM (
    SELECT id, COLUMNS(lambda name: ends_with(name, '_100g') AND NOT starts_with(name, 'carbon_'))
    FROM ${numbered_dump}
)
