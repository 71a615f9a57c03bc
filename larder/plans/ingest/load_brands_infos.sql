WITH cells AS ${dump_values}
SELECT id, brand.clean AS brands_tags, holder.clean AS brand_owner
FROM cells AS brand JOIN cells AS holder USING (id)
WHERE brand.column_name = 'brands_tags' AND holder.column_name = 'brand_owner'
