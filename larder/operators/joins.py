"""Joins between catalog tables, and lookup tables that are size-checked before being broadcast."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from larder.sources.scratch import stage
from larder.sources.stores import Catalog

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def join_large(
    left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the catalog, so that neither is ever broadcast.

    By default, Spark estimates a table's size from its compressed files. Ids and grades compress to about two bytes
    per row, so millions of rows can fall under the broadcast threshold and then use hundreds of megabytes of memory
    in a single process.
    """
    return left.join(right.hint("merge"), key, how)


def join_on_key(dfs: Iterable[DataFrame], key: str = "id") -> DataFrame:
    """Inner join all the DataFrames on `key`. The key column appears once in the result."""
    return reduce(lambda acc, df: join_large(acc, df, key), dfs)


class SharedJoins(ChainMap):
    """A catalog with materialised `join_products` results, shared by analyses that join the same tables."""

    def __init__(self, catalog: Catalog):
        super().__init__(catalog)
        self.joined: dict[tuple[str, ...], DataFrame] = {}


def join_products(catalog: Catalog, *table_names: str) -> DataFrame:
    """Join the named tables with `product_infos`, so that a filter on that table applies to every analysis."""
    if isinstance(catalog, SharedJoins) and table_names in catalog.joined:
        return catalog.joined[table_names]
    if isinstance(catalog, SharedJoins) and table_names[1:] in catalog.joined:
        return join_on_key([catalog[table_names[0]], catalog.joined[table_names[1:]]])
    return join_on_key(catalog[name] for name in (*table_names, "product_infos"))


def join_tagged(
    catalog: Catalog, tag_table: str, tag_col: str, *table_names: str
) -> DataFrame:
    """Return `join_products` with one row per row of `tag_table`, renaming its tag column to `tag_col`.

    The tag table goes first so that AQE skew handling can split a product with very many tags in each join.
    """
    return join_products(catalog, tag_table, *table_names).withColumnRenamed(
        tag_column(catalog[tag_table]), tag_col
    )


def tag_column(table: DataFrame) -> str:
    """Return the name of a tag table's tag column, which can depend on the language of the dump."""
    return next(column for column in table.columns if column != "id")


def dedup_tags(df: DataFrame, tag_col: str) -> DataFrame:
    """Deduplicate to one row per product and non-null tag. Columns other than `id` and `tag_col` must be product-level."""
    return df.filter(col(tag_col).isNotNull()).distinct()


def distinct_product_tags(table: DataFrame, tag_col: str) -> DataFrame:
    """Return the distinct pairs of `id` and tag, excluding null and empty tags. The tag column is named `tag_col`."""
    return (
        table.select("id", col(tag_column(table)).alias(tag_col))
        .filter(col(tag_col) != "")
        .distinct()
    )


def anti_join_known(df: DataFrame, known_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is null or absent from `known_df`.

    The distinct keys are staged first, because AQE only splits a skewed key when both join inputs are plain scans.
    """
    return join_large(
        df, stage(known_df.select(key).distinct(), "known_keys"), key, "left_anti"
    )


class LookupTable:
    """A lookup table with one row per key, for joining to a DataFrame with skewed keys.

    The table is staged and measured once. It is broadcast if it is at most `MAX_BROADCAST_BYTES`. Otherwise a salted
    join is used: each row is replicated for every salt value of its key, and the join is on both key and salt.
    """

    def __init__(self, table: DataFrame, *key: str):
        self.key = list(key)
        self.table = stage(table, "lookup")
        size_bytes = self.table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[
            0
        ]
        self.fits_broadcast = (size_bytes or 0) <= MAX_BROADCAST_BYTES

    def attach(self, df: DataFrame, salt: Column) -> DataFrame:
        """Inner join `df` with the lookup table. `salt` splits each key's rows into small groups."""
        if self.fits_broadcast:
            return df.join(broadcast(self.table), self.key)
        salted_df = df.withColumn("_slice", salt)
        salted_lookup = (
            salted_df.select(*self.key, "_slice")
            .distinct()
            .join(self.table.hint("merge"), self.key)
        )
        return salted_df.join(salted_lookup.hint("merge"), [*self.key, "_slice"]).drop(
            "_slice"
        )
