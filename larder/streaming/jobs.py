"""Streaming jobs that incrementally update tables from incoming dump files.

Each job processes only new files and returns its output table. Restarting a job on the same target
neither loses nor duplicates rows. There is no watermark, so late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from larder.functions import cells
from larder.layout import DEFAULT_LANGUAGE, ColumnKind, Layout
from larder.models.features import FEATURES, LABEL, is_unlabelled
from larder.models.grade_model import GradeModel
from larder.operators.cleaning import clean_columns, explode_tags
from larder.operators.normalize import (
    select_raw_columns,
    build_table,
    clean_rows,
    has_barcode,
)
from larder.operators.profiling import value_counts
from larder.operators.reshape import unpivot_columns
from larder.plans.grading.prediction import MODEL_TABLE, fit_grade_classifier
from larder.plans.ingest.updates import QUARANTINE_TABLE
from larder.session import session_settings
from larder.sources.keyed_table import KeyedTable
from larder.sources.scratch import resolve_output_path
from larder.sources.stores import CatalogSource, FolderTableStore
from larder.streaming.arrivals import DumpStreamSource

MONITORED_COLUMNS = (
    "additives_tags",
    "ingredients_tags",
    "origins_tags",
    LABEL,
    "environmental_score_grade",
)
# Ordering columns for deduplication: the edit with the greatest values is kept for each barcode.
EDIT_PRECEDENCE = ("last_modified_datetime", "product_name", LABEL)
# State holds a count for every value ever seen, so store it on executor disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_import_tags(
    spark: SparkSession,
    source: DumpStreamSource | str,
    target: str | None = None,
    *,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Append the tags of incoming rows to the `tags` table as `code`, `column_name` and `tag`."""
    stream = DumpStreamSource.at(source)
    layout = Layout.standard(language)
    list_columns = layout.of_kind(layout.columns, ColumnKind.LIST)
    df = select_raw_columns(stream.read(spark), ["code", *list_columns]).withColumn(
        "code", expr(cells.trim_punctuation("code"))
    )
    exploded_df = explode_tags(unpivot_columns(df, list_columns, ["code"]), layout)
    tags_df = exploded_df.selectExpr(
        "code", "column_name", f"{cells.trim_punctuation('value')} AS tag"
    )
    return _append_stream(
        stream,
        tags_df,
        FolderTableStore(spark, resolve_output_path(spark, target)),
        "tags",
    )


def stream_value_profile(
    spark: SparkSession,
    source: DumpStreamSource | str,
    target: str | None = None,
    *,
    columns: Sequence[str] = MONITORED_COLUMNS,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Maintain running counts of the cleaned values in `columns`, upserting changed counts after each micro-batch."""
    stream = DumpStreamSource.at(source)
    target = resolve_output_path(spark, target)
    counts_df = value_counts(
        clean_columns(stream.read(spark), Layout.standard(language), columns)
    )
    # Running counts increase monotonically, so the maximum is the latest value.
    table = KeyedTable(
        spark, f"{target}/value_counts", counts_df.schema, ["column_name", "value"]
    )
    with session_settings(spark, ROCKSDB_STATE_SETTINGS):
        stream.run(
            {
                "value_counts": counts_df.writeStream.outputMode("update").foreachBatch(
                    table.upsert
                )
            },
            target,
        )
    return table.read()


def stream_latest_products(
    spark: SparkSession, source: DumpStreamSource | str, target: str | None = None
) -> DataFrame:
    """Upsert the latest edit for each barcode, handling late and duplicate edits.

    Rows without a barcode are quarantined unchanged in `rows_without_barcode`.
    """
    stream = DumpStreamSource.at(source)
    store = FolderTableStore(spark, resolve_output_path(spark, target))
    raw_df = stream.read(spark)
    edits_df = clean_rows(raw_df.filter(has_barcode()), ["code", *EDIT_PRECEDENCE])
    table = KeyedTable(
        spark, f"{store.root}/latest_products", edits_df.schema, ["code"]
    )
    writers = {
        "latest_products": edits_df.writeStream.foreachBatch(table.upsert),
        QUARANTINE_TABLE: _create_file_sink(
            raw_df.filter(~has_barcode()), store.path(QUARANTINE_TABLE)
        ),
    }
    stream.run(writers, store.root)
    return table.read()


def stream_grade_scoring(
    spark: SparkSession,
    source: DumpStreamSource | str,
    target: str | None = None,
    *,
    catalog: CatalogSource,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Predict a grade for each incoming unlabelled row and append it to the `predictions` table.

    The first run fits the model on `catalog` and saves it with its imputation values. Every run scores with the saved
    model, so predictions are stable across restarts.
    """
    stream = DumpStreamSource.at(source)
    store = FolderTableStore(spark, resolve_output_path(spark, target))
    build_key = " ".join(features)
    if not store.is_sealed(MODEL_TABLE, build_key):
        store.replace_table(
            MODEL_TABLE, fit_grade_classifier(spark, catalog, features=features)
        )
        store.seal(MODEL_TABLE, build_key)
    model = GradeModel.from_table(store[MODEL_TABLE])

    unlabelled_df = select_raw_columns(
        stream.read(spark), ["code", LABEL, *features]
    ).filter(is_unlabelled())
    return _append_stream(
        stream,
        model.predict(build_table(unlabelled_df, features, keep=["code"])),
        store,
        "predictions",
    )


def _create_file_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Create a Parquet sink. Spark logs the files of each committed batch, and readers see only those files."""
    return df.writeStream.format("parquet").option("path", path)


def _append_stream(
    stream: DumpStreamSource, df: DataFrame, store: FolderTableStore, name: str
) -> DataFrame:
    stream.run({name: _create_file_sink(df, store.path(name))}, store.root)
    return store.spark.read.schema(df.schema).parquet(store.path(name))
