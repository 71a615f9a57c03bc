-- The latest edit of each barcode once the whole dump has arrived.
SELECT code, last_modified_datetime, product_name, nutriscore_grade
FROM ${load_product_infos} JOIN ${load_metadata_infos} USING (id) JOIN ${load_score_tables} USING (id)
WHERE code <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY code
    ORDER BY last_modified_datetime DESC NULLS LAST, product_name DESC NULLS LAST, nutriscore_grade DESC NULLS LAST)
