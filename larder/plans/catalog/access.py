"""Preview, query, join and export the tables of a stored catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_set, sort_array
from pyspark.sql.types import NumericType, StructField

from larder.concurrency import run_concurrently
from larder.functions.sql import array_of, identifier, literal
from larder.layout import STANDARD_TABLES, STUDY_TABLES
from larder.operators.joins import join_on_key, tag_column
from larder.operators.profiling import column_statistics, row_counts, summarise_tables
from larder.operators.ranking import preview_table
from larder.operators.reshape import project_columns, stack_tables
from larder.sources.csv_export import export_tables
from larder.sources.scratch import resolve_output_path
from larder.sources.stores import (
    TABLE_PREFIX,
    Catalog,
    CatalogSource,
    open_catalog,
    open_tables,
)

PREVIEW_TABLES = ("product_infos", "brands_infos", "nutritional_values")
JOINED_TABLES = ("nutritional_infos", "brands_infos", "origins", "purchase_places")

# Product sheet fields: scalar columns by source table, and the tag table for each list column.
PRODUCT_SHEET_SCALAR_COLUMNS = {
    "product_infos": ("code", "product_name"),
    "nutritional_infos": ("nutriscore_grade",),
    "environmental_infos": ("environmental_score_grade",),
    "nutritional_values": ("energy_kcal_100g", "sugars_100g"),
}
PRODUCT_SHEET_LIST_TABLES = {
    "brands": "brands_infos",
    "categories": "categories",
    "origins": "origins",
    "countries": "purchase_places",
    "ingredients": "ingredients",
    "additives": "additives",
}

FIBER_BY_GRADE_SQL = """
    SELECT nutriscore_grade, count(*) AS products, avg(fiber_100g) AS avg_fiber
    FROM food_nutritional_values
    JOIN food_nutritional_infos USING (id)
    JOIN food_product_infos USING (id)
    WHERE fiber_100g >= :min_fiber AND id IN (SELECT id FROM food_purchase_places WHERE countries_fr = :country)
    GROUP BY nutriscore_grade
"""
FIBER_BY_GRADE_PARAMETERS = {"country": "France", "min_fiber": 3}


def query_tables(
    spark: SparkSession,
    tables: Catalog,
    sql: str,
    parameters: Mapping | None = None,
    prefix: str = TABLE_PREFIX,
) -> DataFrame:
    """Run a SQL statement with named parameters, registering each table as the temp view `<prefix><name>`.

    The views are dropped once the statement is resolved, so a later statement cannot read the wrong catalog. Any
    existing temp views with the same names are restored.
    """
    views = [identifier(prefix + name) for name in tables]
    existing = (
        view
        for view in views
        if spark.catalog.tableExists(view) and spark.catalog.getTable(view).isTemporary
    )
    saved_views = {view: spark.table(view) for view in existing}
    try:
        for view, table in zip(views, tables.values()):
            table.createOrReplaceTempView(view)
        return spark.sql(sql, dict(parameters or {}))
    finally:
        for name in tables:
            spark.catalog.dropTempView(prefix + name)
        for view, table in saved_views.items():
            table.createTempView(view)


def user_sql_query(
    spark: SparkSession,
    source: CatalogSource,
    *,
    sql: str = FIBER_BY_GRADE_SQL,
    parameters: Mapping | None = None,
    tables: Sequence[str] = tuple(STANDARD_TABLES),
) -> DataFrame:
    """Run user-supplied SQL, exposing each existing table in `tables` as `food_<table>`.

    Parameters such as `:country` are bound as values, never interpolated into the SQL. The default statement
    counts the high-fiber products sold in a country by nutrition grade.
    """
    catalog = open_catalog(spark, source)
    if sql == FIBER_BY_GRADE_SQL:
        parameters = {**FIBER_BY_GRADE_PARAMETERS, **(parameters or {})}
    available_tables = open_tables(
        spark, catalog, [name for name in tables if name in catalog]
    )
    return query_tables(spark, available_tables, sql, parameters)


def table_row_counts(
    spark: SparkSession, source: CatalogSource, *, tables: Sequence[str] = STUDY_TABLES
) -> DataFrame:
    """Count the rows of each table."""
    return row_counts(open_tables(spark, source, tables))


def preview_tables(
    spark: SparkSession,
    source: CatalogSource,
    *,
    tables: Sequence[str] = PREVIEW_TABLES,
    rows: int = 5,
) -> DataFrame:
    """Return the first rows of each table, unpivoted to one row per cell so that different schemas can be unioned."""
    catalog = open_catalog(spark, source)

    def cell_struct_sql(field: StructField) -> str:
        name = identifier(field.name)
        text, number = (
            ("NULL", name)
            if isinstance(field.dataType, NumericType)
            else (name, "NULL")
        )
        return f"""struct(
            {literal(field.name)} AS column_name, id, STRING({text}) AS text_value, DOUBLE({number}) AS number_value)"""

    def build_preview(name: str) -> DataFrame:
        cells = array_of(
            cell_struct_sql(field)
            for field in catalog[name].schema
            if field.name != "id"
        )
        return preview_table(catalog[name], rows).selectExpr(
            "row_no", f"inline({cells})"
        )

    return stack_tables(run_concurrently(spark, tables, build_preview))


def recompose_tables(
    spark: SparkSession, source: CatalogSource, *, tables: Sequence[str] = JOINED_TABLES
) -> DataFrame:
    """Join the tables on id, returning one row per combination of a product's rows across them."""
    return join_on_key(open_tables(spark, source, tables).values())


def product_sheets(spark: SparkSession, source: CatalogSource) -> DataFrame:
    """Denormalize the catalog to one row per product, with each list as sorted, comma-separated tags.

    Tags are aggregated before the joins, so there is no fan-out and each table is shuffled once.
    """
    tables = open_tables(
        spark,
        source,
        [*PRODUCT_SHEET_SCALAR_COLUMNS, *PRODUCT_SHEET_LIST_TABLES.values()],
    )

    def aggregate_tags(table: DataFrame, name: str) -> DataFrame:
        tag = col(tag_column(table))
        return (
            table.filter(tag != "")
            .groupBy("id")
            .agg(array_join(sort_array(collect_set(tag)), ",").alias(name))
        )

    scalar_dfs = [
        project_columns(tables[table], columns)
        for table, columns in PRODUCT_SHEET_SCALAR_COLUMNS.items()
    ]
    tag_dfs = [
        aggregate_tags(tables[table], name)
        for name, table in PRODUCT_SHEET_LIST_TABLES.items()
    ]
    return reduce(lambda acc, df: acc.join(df, "id", "left"), scalar_dfs + tag_dfs)


def export_tables_csv(
    spark: SparkSession,
    source: CatalogSource,
    target: str | None = None,
    *,
    tables: Sequence[str] = STUDY_TABLES,
) -> DataFrame:
    """Export tables to `<target>/<table>` as CSV with a header row, sorted by id.

    Returns per-column statistics read back from the exported files, for validation against the source tables.
    """
    exports = export_tables(
        spark, open_tables(spark, source, tables), resolve_output_path(spark, target)
    )
    return summarise_tables(spark, exports, column_statistics).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "row_count - filled_count AS null_count",
        "empty_count",
        "char_count",
        "max_number",
    )
