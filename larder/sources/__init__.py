"""Reading dumps and catalogs, and writing tables and exports."""
