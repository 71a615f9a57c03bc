SELECT * FROM ${layout_rows} WHERE count > 1
