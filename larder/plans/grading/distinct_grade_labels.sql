SELECT DISTINCT nutriscore_grade, role FROM ${graded_products}
