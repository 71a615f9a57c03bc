WITH products AS (
    SELECT date_trunc('month', created_datetime) AS month, nullif(creator, '') AS creator
    FROM ${load_product_infos} JOIN ${load_metadata_infos} AS edits USING (id)
    WHERE code <> '' AND created_datetime IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY code ORDER BY created_datetime, nullif(edits.creator, '') NULLS LAST)
), added AS (
    SELECT month, creator, count(*) AS products, month = min(month) OVER (PARTITION BY creator) AS is_debut
    FROM products GROUP BY month, creator
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM products
)
SELECT
    strftime(calendar.month, '%Y-%m') AS month,
    coalesce(sum(products), 0)::BIGINT AS new_products,
    (sum(sum(products)) OVER (ORDER BY calendar.month))::BIGINT AS total_products,
    count(creator) AS contributors,
    count(creator) FILTER (is_debut) AS new_contributors,
    first(creator ORDER BY products DESC, creator) FILTER (creator IS NOT NULL) AS top_creator,
    coalesce(max(products) FILTER (creator IS NOT NULL), 0) AS top_creator_products
FROM calendar LEFT JOIN added USING (month)
GROUP BY calendar.month
