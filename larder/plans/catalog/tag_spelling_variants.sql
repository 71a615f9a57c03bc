WITH tags AS (
    SELECT 'brands_infos' AS table_name, brands_tags AS tag FROM brands_infos
    UNION ALL SELECT 'categories', categories_tags FROM categories
    UNION ALL SELECT 'origins', origins_tags FROM origins
    UNION ALL SELECT 'purchase_places', countries_fr FROM purchase_places
    UNION ALL SELECT 'ingredients', ingredients_tags FROM ingredients
    UNION ALL SELECT 'additives', additives_tags FROM additives
), spellings AS (
    SELECT table_name, tag, count(*) AS mentions FROM tags WHERE tag IS NOT NULL GROUP BY ALL
)
SELECT *, first(tag) OVER alike AS usual_tag, first(mentions) OVER alike AS usual_mentions
FROM spellings
WINDOW alike AS (PARTITION BY table_name, lower(nfc_normalize(trim(tag, ' ' || chr(160)))) ORDER BY mentions DESC, tag)
QUALIFY tag <> usual_tag
