-- Every dump column with the kind of value that it holds.
SELECT column_name, CASE
    WHEN regexp_matches(column_name, '_(tags|fr)$') OR column_name IN (
        'categories', 'origins', 'labels', 'countries', 'traces', 'states', 'packaging', 'packaging_text',
        'emb_codes', 'purchase_places', 'stores', 'allergens') THEN 'list'
    WHEN regexp_matches(column_name, '_(100g|score)$') THEN 'number'
    WHEN column_name = 'nova_group' THEN 'integer'
    WHEN ends_with(column_name, '_datetime') THEN 'time'
    ELSE 'text'
END AS kind
FROM (DESCRIBE product_dump)
