"""Jobs that ingest dumps into catalog tables."""

from larder.plans.ingest.catalog_import import (
    drop_catalog,
    import_catalog,
    import_catalog_restart,
    import_catalog_text,
    reload_catalog,
)
from larder.plans.ingest.dump_files import (
    dump_header_schemas,
    import_dump_files,
    read_dump_cells,
    validate_dump_files,
)
from larder.plans.ingest.tables import (
    clean_cells,
    load_brands_infos,
    load_custom_layout,
    load_metadata_infos,
    load_nutritional_values,
    load_product_infos,
    load_score_tables,
    load_tag_tables,
    load_tidy_tags,
    number_products,
)
from larder.plans.ingest.updates import merge_dump_tags, merge_dump_updates

__all__ = [
    "clean_cells",
    "drop_catalog",
    "dump_header_schemas",
    "import_catalog",
    "import_catalog_restart",
    "import_catalog_text",
    "import_dump_files",
    "load_brands_infos",
    "load_custom_layout",
    "load_metadata_infos",
    "load_nutritional_values",
    "load_product_infos",
    "load_score_tables",
    "load_tag_tables",
    "load_tidy_tags",
    "merge_dump_tags",
    "merge_dump_updates",
    "number_products",
    "read_dump_cells",
    "reload_catalog",
    "validate_dump_files",
]
