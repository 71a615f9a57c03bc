WITH latest AS (
    SELECT edit.* EXCLUDE (id)
    FROM ${load_product_infos} AS edit JOIN ${load_metadata_infos} USING (id)
    WHERE code <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY code
        ORDER BY last_modified_datetime DESC NULLS LAST, url DESC NULLS LAST, product_name DESC NULLS LAST,
            abbreviated_product_name DESC NULLS LAST, generic_name DESC NULLS LAST, owner DESC NULLS LAST,
            image_url DESC NULLS LAST)
), updated AS (
    SELECT id, latest.* FROM product_infos JOIN latest ON product_infos.code = latest.code
    EXCEPT
    SELECT * FROM product_infos
)
SELECT *, 'updated' AS action FROM updated
UNION ALL
SELECT *, 'kept' FROM product_infos ANTI JOIN updated USING (id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM product_infos) + row_number() OVER (ORDER BY code), *, 'inserted'
FROM latest ANTI JOIN product_infos USING (code)
