"""Clean a dump's columns and unpivot them into a single long-format table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions import cells
from larder.functions.sql import literal
from larder.layout import STANDARD_LAYOUT, TYPED_KINDS, ColumnKind, Layout
from larder.operators.reshape import unpivot_in_batches, union_all


def unpivot_raw_cells(
    dump: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    nulls: bool = False,
) -> DataFrame:
    """Unpivot `columns` into one row per raw cell, with the `keep` columns, `column_name` and `value`.

    Most cells in a dump are null, and these are dropped unless `nulls` is true.
    """
    long_df = unpivot_in_batches(dump, columns, keep)
    return _with_value(
        long_df if nulls else long_df.filter("value <> ''"),
        cells.replace_quotes("value"),
    )


def list_items(text: str, layout: Layout) -> str:
    """Return a SQL expression that splits a list into an array of untrimmed items, using the layout's options."""
    return cells.tidy_tags(text) if layout.tidy_tags else cells.split_tags(text)


def trim_cell(text: str, kind: ColumnKind, layout: Layout) -> str:
    """Return a SQL expression that trims a cell of the given kind, using the layout's options."""
    keeps_punctuation = kind in TYPED_KINDS and not layout.trim_numeric
    return (
        cells.trim_spaces(text) if keeps_punctuation else cells.trim_punctuation(text)
    )


def explode_tags(df: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Explode the lists in `value` into one row per untrimmed item. Null lists produce no rows."""
    return _with_value(df, f"explode({list_items('value', layout)})")


def clean_columns(
    dump: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    nulls: bool = True,
) -> DataFrame:
    """Return the cleaned text of `columns` in long format: the `keep` columns, `column_name` and `value`.

    A list produces one row per item. Any other cell produces one row, unless it is null and `nulls` is false. By
    default, every column not in `keep` is cleaned. No shuffle is involved, so `dump` may be a streaming DataFrame.
    """
    if columns is None:
        columns = [column for column in dump.columns if column not in keep]
    cleaned_dfs = []
    for kinds in ((ColumnKind.TEXT,), (ColumnKind.LIST,), TYPED_KINDS):
        selected_columns = layout.of_kind(columns, *kinds)
        if not selected_columns:
            continue
        if ColumnKind.LIST in kinds:
            long_df = explode_tags(
                unpivot_raw_cells(dump, selected_columns, keep), layout
            )
        else:
            long_df = unpivot_raw_cells(dump, selected_columns, keep, nulls)
        fill_tokens = {
            column: layout.fill_tokens[column]
            for column in selected_columns
            if column in layout.fill_tokens
        }
        cleaned_dfs.append(
            _fill_empty_values(
                _with_value(long_df, trim_cell("value", kinds[0], layout)), fill_tokens
            )
        )
    return union_all(cleaned_dfs)


def _fill_empty_values(trimmed_df: DataFrame, fill_tokens: dict[str, str]) -> DataFrame:
    if not fill_tokens:
        return trimmed_df
    cases = " ".join(
        f"WHEN {literal(column)} THEN {literal(token)}"
        for column, token in fill_tokens.items()
    )
    return _with_value(
        trimmed_df, cells.fill_empty("value", f"CASE column_name {cases} END")
    )


def _with_value(long_df: DataFrame, expression: str) -> DataFrame:
    return long_df.selectExpr(
        *(column for column in long_df.columns if column != "value"),
        f"{expression} AS value",
    )
