"""Jobs that profile a dump before it is imported."""

from larder.plans.profiling.allergens import allergen_exposure
from larder.plans.profiling.contents import (
    grades_by_processing,
    nutrient_drift,
    top_tags,
)
from larder.plans.profiling.growth import catalog_growth
from larder.plans.profiling.profiles import (
    explore_dump,
    export_column_profiles,
    profile_clean_values,
    profile_multivalued,
    profile_raw_values,
    profile_table_fanout,
)
from larder.plans.profiling.quality import (
    approx_column_cardinality,
    profile_cleaning_effect,
    profile_column_summary,
    profile_malformed_values,
    repeated_barcodes,
)

__all__ = [
    "allergen_exposure",
    "approx_column_cardinality",
    "catalog_growth",
    "explore_dump",
    "export_column_profiles",
    "grades_by_processing",
    "nutrient_drift",
    "profile_clean_values",
    "profile_cleaning_effect",
    "profile_column_summary",
    "profile_malformed_values",
    "profile_multivalued",
    "profile_raw_values",
    "profile_table_fanout",
    "repeated_barcodes",
    "top_tags",
]
