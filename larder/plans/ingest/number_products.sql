SELECT id, code, url, product_name, last_modified_datetime FROM ${numbered_dump}
