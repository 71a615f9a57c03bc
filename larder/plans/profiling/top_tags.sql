SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, tag)::INTEGER AS rank,
    tag,
    count(*) AS products
FROM ${load_tidy_tags}
GROUP BY column_name, tag
QUALIFY rank <= 10
