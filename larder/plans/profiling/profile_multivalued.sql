SELECT column_name, id, count(*) AS count FROM ${clean_cells} GROUP BY ALL HAVING count(*) > 1
