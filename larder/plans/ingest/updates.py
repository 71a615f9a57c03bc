"""Incrementally update a stored catalog without a full reload."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from larder.errors import LayoutError
from larder.functions import cells
from larder.functions.sql import array_of, identifier
from larder.layout import (
    DEFAULT_LANGUAGE,
    STANDARD_TABLES,
    STUDY_TABLES,
    Layout,
    require_columns,
)
from larder.operators.normalize import (
    build_table,
    clean_rows,
    has_barcode,
    normalize_tables,
)
from larder.operators.numbering import assign_row_ids
from larder.operators.ranking import max_row_per_key
from larder.operators.reshape import unpivot_in_batches, stack_tables, union_all
from larder.sources.dump import DumpSource, open_dump_for_catalog
from larder.sources.scratch import Workspace, stage
from larder.sources.stores import (
    CatalogSource,
    FolderTableStore,
    Target,
    open_catalog,
    open_target,
)

MERGED_TABLE = "merged_product_infos"
QUARANTINE_TABLE = "rows_without_barcode"

_LAST_MODIFIED_COLUMN = "last_modified_datetime"
_DETAIL_COLUMNS = [
    column for column in STANDARD_TABLES["product_infos"] if column != "code"
]


def merge_dump_updates(
    spark: SparkSession,
    source: CatalogSource,
    target: Target = None,
    *,
    dump: DumpSource | None = None,
) -> DataFrame:
    """Upsert a newer dump into the product table by barcode, preserving existing product ids.

    `dump` defaults to the `product_dump` table of `source`. Writes the result to `merged_product_infos` and quarantines
    dump rows without a barcode in `rows_without_barcode`. The input is never modified, so the job is idempotent.
    """
    catalog = open_catalog(spark, source)
    dump_df = open_dump_for_catalog(spark, catalog, dump)
    edits = clean_rows(
        dump_df.filter(has_barcode()), ["code", _LAST_MODIFIED_COLUMN, *_DETAIL_COLUMNS]
    )
    latest_edits = stage(
        max_row_per_key(edits, ["code"]).drop(_LAST_MODIFIED_COLUMN), "latest_edits"
    )
    outputs = {
        MERGED_TABLE: upsert_products(catalog["product_infos"], latest_edits),
        QUARANTINE_TABLE: dump_df.filter(~has_barcode()),
    }
    return open_target(spark, target).replace_tables(outputs)[MERGED_TABLE]


def merge_dump_tags(
    spark: SparkSession,
    source: CatalogSource,
    target: Target = None,
    *,
    dump: DumpSource | None = None,
    tables: Sequence[str] = STUDY_TABLES,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Merge a newer dump into the whole catalog, preserving existing product ids.

    Products are upserted as in `merge_dump_updates`. In the other `tables`, rows for products in the dump are replaced
    with those of their latest edit, and the rest are unchanged. Writes a complete catalog and `rows_without_barcode` to
    `target`. The input is never modified, so the job is idempotent. Returns every non-null cell of the other tables.
    """
    catalog = open_catalog(spark, source)
    store = open_target(spark, target)
    if (
        isinstance(catalog, FolderTableStore)
        and isinstance(store, FolderTableStore)
        and catalog.root == store.root
    ):
        raise LayoutError("a merge must not write over the catalog that it reads")
    dump_df = open_dump_for_catalog(spark, catalog, dump)
    layout = Layout.standard(language).only(
        *(name for name in tables if name != "product_infos")
    )
    with Workspace() as workspace:
        latest_edits = workspace.stage(
            _get_latest_edits(dump_df, layout.columns), "latest_edits"
        )
        products = workspace.stage(
            upsert_products(
                catalog["product_infos"], latest_edits.select("code", *_DETAIL_COLUMNS)
            ),
            "products",
        )
        refreshed = (
            products.select("id", "code")
            .join(latest_edits, "code")
            .select("id", *map(identifier, layout.columns))
        )
        refreshed = workspace.stage(refreshed, "refreshed")
        merged_tables = {
            name: catalog[name]
            .join(refreshed.select("id"), "id", "left_anti")
            .unionByName(new_rows)
            for name, new_rows in normalize_tables(refreshed, layout).items()
        }
        other_tables = {
            "product_infos": products.drop("action"),
            QUARANTINE_TABLE: dump_df.filter(~has_barcode()),
        }
        # The merged ids don't correspond to any single dump, so these tables are only compatible with each other.
        written_tables = store.import_tables(
            merged_tables | other_tables, uuid.uuid4().hex
        )
    non_null_values = stack_tables(
        {name: _unpivot_non_null_values(written_tables[name]) for name in merged_tables}
    )
    return non_null_values.select(
        "table_name", "id", "column_name", "text_value", "number_value"
    )


def _get_latest_edits(dump_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest edit for each barcode, with cleaned product details and the raw values of `columns`.

    Each row's cells are packed into a single array, which also serves as the final tie-breaker.
    """
    edit_columns = ["code", _LAST_MODIFIED_COLUMN, *_DETAIL_COLUMNS]
    require_columns(dump_df.columns, [*edit_columns, *columns])

    def build_unpack_exprs(names: Sequence[str]) -> list[str]:
        return [
            f"_cells[{dump_df.columns.index(name)}] AS {identifier(name)}"
            for name in names
        ]

    all_cells = cells.replace_quotes_in_array(
        array_of(map(identifier, dump_df.columns))
    )
    packed = dump_df.filter(has_barcode()).selectExpr(f"{all_cells} AS _cells")
    edits = build_table(
        packed.selectExpr("_cells", *build_unpack_exprs(edit_columns)),
        edit_columns,
        keep=["_cells"],
    ).select(*edit_columns, "_cells")
    return max_row_per_key(edits, ["code"]).selectExpr(
        "code", *_DETAIL_COLUMNS, *build_unpack_exprs(columns)
    )


def _unpivot_non_null_values(table: DataFrame) -> DataFrame:
    def unpivot_by_type(value_type: str, value_column: str) -> DataFrame:
        columns = [
            name
            for name, dtype in table.dtypes
            if name != "id" and (dtype == "string") == (value_type == "string")
        ]
        non_null_values = unpivot_in_batches(table, columns, ["id"]).filter(
            "value IS NOT NULL"
        )
        return non_null_values.select(
            "id", "column_name", col("value").cast(value_type).alias(value_column)
        )

    return union_all(
        [
            unpivot_by_type("string", "text_value"),
            unpivot_by_type("double", "number_value"),
        ]
    )


def upsert_products(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` (one row per barcode) into `products`, recording each row's outcome in an `action` column.

    Every existing row with a matching barcode is updated. New barcodes get the next sequential ids, in byte order.
    """
    old_details = struct(*_DETAIL_COLUMNS)
    new_details = col("new")
    existing = (
        products.join(
            updates.select("code", struct(*_DETAIL_COLUMNS).alias("new")),
            "code",
            "left",
        )
        .select(
            "id",
            "code",
            coalesce(new_details, old_details).alias("details"),
            (new_details != old_details).alias("changed"),
        )
        .select(
            "id",
            "code",
            "details.*",
            when(col("changed"), "updated").otherwise("kept").alias("action"),
        )
    )
    max_id = products.agg(F.max("id")).first()[0] or 0
    new_products = stage(
        updates.join(products.select("code").distinct(), "code", "left_anti"),
        "new_products",
    )
    inserted = assign_row_ids(new_products, "code").withColumns(
        {"id": col("id") + max_id, "action": lit("inserted")}
    )
    return existing.unionByName(inserted)
