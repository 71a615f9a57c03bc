PIVOT ${dump_values}
ON column_name IN ('code', 'url', 'product_name', 'abbreviated_product_name', 'generic_name', 'owner', 'image_url')
USING any_value(clean)
GROUP BY id
