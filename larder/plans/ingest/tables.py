"""Jobs that load selected tables from a dump, assigning the same ids as a full import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.layout import DEFAULT_LANGUAGE, STANDARD_LAYOUT, ColumnKind, Layout
from larder.operators.cleaning import clean_columns, explode_tags
from larder.operators.normalize import build_table, normalize_tables, assign_dump_ids
from larder.operators.reshape import unpivot_columns, stack_tables
from larder.plans.ingest.catalog_import import NUMBERED_TABLE
from larder.sources.dump import DumpSource, fingerprint_dump, open_raw_dump
from larder.sources.scratch import stage
from larder.sources.stores import Target, open_target

SCORE_TABLES = ("nova_infos", "environmental_infos", "nutritional_infos")
RETAIL_LAYOUT = "retail code labels_tags stores no_nutrition_data"


def load_tables(
    spark: SparkSession, source: DumpSource, target: Target, layout: Layout
) -> dict[str, DataFrame]:
    """Write and return the layout's tables, overwriting existing versions.

    Unlike a full import, this reads only the dump columns needed to build the tables and assign ids. Tables from
    another dump in the target folder cannot be opened together with the new ones.
    """
    version = fingerprint_dump(spark, source)
    numbered = assign_dump_ids(open_raw_dump(spark, source), layout.columns)
    if len(layout.tables) > 1:
        numbered = stage(numbered, NUMBERED_TABLE)
    return open_target(spark, target).import_tables(
        normalize_tables(numbered, layout), version
    )


def _load_standard_table(
    spark: SparkSession, source: DumpSource, target: Target, name: str
) -> DataFrame:
    return load_tables(spark, source, target, STANDARD_LAYOUT.only(name))[name]


def number_products(
    spark: SparkSession, source: DumpSource, target: Target = None
) -> DataFrame:
    """Assign consecutive ids to dump rows in barcode order, and write the rows with all their columns.

    Returns each id with the columns that identify its row.
    """
    numbered = assign_dump_ids(open_raw_dump(spark, source))
    stored = open_target(spark, target).replace_table(NUMBERED_TABLE, numbered)
    return stored.select("id", "code", "url", "product_name", "last_modified_datetime")


def clean_cells(
    spark: SparkSession, source: DumpSource, *, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Clean and unpivot all dump columns into a long-format table of `id`, `column_name` and string `value`."""
    numbered = stage(assign_dump_ids(open_raw_dump(spark, source)), NUMBERED_TABLE)
    return clean_columns(numbered, Layout.standard(language), keep=["id"])


def load_product_infos(
    spark: SparkSession, source: DumpSource, target: Target = None
) -> DataFrame:
    """Write the table of barcodes, names and URLs. Rows with a missing or duplicate barcode are kept."""
    return _load_standard_table(spark, source, target, "product_infos")


def load_brands_infos(
    spark: SparkSession, source: DumpSource, target: Target = None
) -> DataFrame:
    """Write one row per product and brand, with the brand owner. Products without brands are omitted."""
    return _load_standard_table(spark, source, target, "brands_infos")


def load_metadata_infos(
    spark: SparkSession, source: DumpSource, target: Target = None
) -> DataFrame:
    """Write the table of contributors and edit timestamps. Malformed timestamps become null."""
    return _load_standard_table(spark, source, target, "metadata_infos")


def load_nutritional_values(
    spark: SparkSession, source: DumpSource, target: Target = None
) -> DataFrame:
    """Write the table of all nutrients as numeric columns. Malformed values become null."""
    return _load_standard_table(spark, source, target, "nutritional_values")


def load_score_tables(
    spark: SparkSession, source: DumpSource, target: Target = None
) -> DataFrame:
    """Write the NOVA, environmental and nutrition score tables. Returns their columns as one wide table."""
    layout = STANDARD_LAYOUT.only(*SCORE_TABLES)
    version = fingerprint_dump(spark, source)
    numbered = stage(
        assign_dump_ids(open_raw_dump(spark, source), layout.columns), NUMBERED_TABLE
    )
    open_target(spark, target).import_tables(
        normalize_tables(numbered, layout), version
    )
    return build_table(numbered, layout.columns, layout)


def load_tag_tables(
    spark: SparkSession,
    source: DumpSource,
    target: Target = None,
    *,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Write every table defined by a single list column. Returns their union as `table_name`, `id` and `tag`."""
    layout = Layout.standard(language)
    names = [
        name
        for name, columns in layout.tables.items()
        if list(map(layout.kind, columns)) == [ColumnKind.LIST]
    ]
    tables = load_tables(spark, source, target, layout.only(*names))
    return stack_tables(
        {name: table.toDF("id", "tag") for name, table in tables.items()}
    )


def load_custom_layout(
    spark: SparkSession,
    source: DumpSource,
    target: Target = None,
    *,
    layout: Layout | str = RETAIL_LAYOUT,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Write the tables of a custom layout, and return the first table.

    Each line of `layout` specifies a table name and its columns. Two list columns in one table are exploded into
    their Cartesian product. A layout that references a column missing from the dump is rejected.
    """
    layout = Layout.resolve(layout, language)
    return load_tables(spark, source, target, layout)[next(iter(layout.tables))]


def load_tidy_tags(
    spark: SparkSession, source: DumpSource, *, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return non-empty tags, deduplicated per product so that a tag's row count equals its product count."""
    layout = Layout.standard(language, tidy_tags=True)
    list_columns = layout.of_kind(layout.columns, ColumnKind.LIST)
    numbered = assign_dump_ids(open_raw_dump(spark, source), list_columns)
    return explode_tags(
        unpivot_columns(numbered, list_columns, ["id"]), layout
    ).withColumnRenamed("value", "tag")
