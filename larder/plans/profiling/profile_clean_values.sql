SELECT column_name, value, count(*) AS count FROM ${clean_cells} GROUP BY ALL
