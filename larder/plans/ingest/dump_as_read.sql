-- The dump with empty fields as null and double quotes as underscores.
SELECT replace(nullif(COLUMNS(*), ''), '"', '_') FROM product_dump
