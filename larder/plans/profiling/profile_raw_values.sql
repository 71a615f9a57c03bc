SELECT column_name, value, count(*) AS count FROM ${dump_cells} GROUP BY ALL
