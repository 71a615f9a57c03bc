"""Jobs that inspect, query and export a stored catalog."""

from larder.plans.catalog.access import (
    export_tables_csv,
    preview_tables,
    product_sheets,
    recompose_tables,
    table_row_counts,
    user_sql_query,
)
from larder.plans.catalog.hierarchy import category_hierarchy
from larder.plans.catalog.integrity import (
    catalog_integrity,
    implausible_nutrients,
    tag_spelling_variants,
)

__all__ = [
    "catalog_integrity",
    "category_hierarchy",
    "export_tables_csv",
    "implausible_nutrients",
    "preview_tables",
    "product_sheets",
    "recompose_tables",
    "table_row_counts",
    "tag_spelling_variants",
    "user_sql_query",
]
