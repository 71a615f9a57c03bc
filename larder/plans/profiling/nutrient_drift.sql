WITH in_catalog AS (
    SELECT nutrient, count(amount) / count(*) AS catalog_coverage, median(amount) AS catalog_median
    FROM nutritional_values UNPIVOT INCLUDE NULLS (amount FOR nutrient IN (COLUMNS(* EXCLUDE (id))))
    GROUP BY nutrient
), in_dump AS (
    SELECT nutrient, count(amount) / count(*) AS dump_coverage, median(amount) AS dump_median
    FROM ${load_nutritional_values} UNPIVOT INCLUDE NULLS (amount FOR nutrient IN (COLUMNS(* EXCLUDE (id))))
    GROUP BY nutrient
)
SELECT * FROM in_catalog JOIN in_dump USING (nutrient)
