"""Normalize the wide dump into the catalog's narrow, cleaned tables.

Once row ids are assigned, each table is a projection with one `explode` per list column. No further joins or
shuffles are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from larder.errors import DumpError
from larder.functions import cells, lines
from larder.functions.sql import array_of, identifier, literal
from larder.layout import STANDARD_LAYOUT, ColumnKind, Layout, require_columns
from larder.operators.cleaning import list_items, trim_cell
from larder.operators.numbering import KEY_DEPTHS, assign_row_ids
from larder.sources.text_dump import TextDump, split_fields

PARSERS = {
    ColumnKind.NUMBER: cells.parse_number,
    ColumnKind.INTEGER: cells.parse_integer,
    ColumnKind.TIME: cells.parse_time,
}

# The leading fields of a dump contain names, contributors and edit times.
LEADING_TIEBREAK_FIELDS = 16


def select_raw_columns(dump: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns`, replacing empty fields with null and double quotes with underscores."""
    require_columns(dump.columns, columns)
    return dump.selectExpr(*_raw_column_expressions(columns))


def _raw_column_expressions(columns: Sequence[str]) -> list[str]:
    return [
        f"{cells.replace_quotes(name)} AS {name}" for name in map(identifier, columns)
    ]


def has_barcode() -> Column:
    """Return whether a dump row's `code` is non-empty after trimming. The result is never null."""
    return expr(f"code IS NOT NULL AND {cells.trim_punctuation('code')} <> ''")


def assign_dump_ids(
    dump: DataFrame | TextDump, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return a sequential `id` and the raw values of `columns` (all columns by default).

    Ids start at 1 and are ordered by `code` and then by the other columns, so they are deterministic for a given dump.
    Rows that are equal up to the last selected column are interchangeable, so later columns are not read.
    """
    if "id" in dump.columns:
        raise DumpError("the dump already has a column named id")
    columns = list(columns or dump.columns)
    require_columns(dump.columns, ["code", *columns])
    order = ["code", *(column for column in dump.columns if column != "code")]
    order = order[: max(map(order.index, columns)) + 1]
    return (
        _assign_ids_to_lines if isinstance(dump, TextDump) else _assign_ids_to_rows
    )(dump, order, columns)


def _assign_ids_to_rows(
    dump: DataFrame, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    names = [identifier(name) for name in order]
    fields = [cells.replace_quotes(name) for name in names]
    code, *tiebreakers = _sort_keys(
        fields, lambda count: cells.replace_quotes_in_array(array_of(names[:count]))
    )
    return assign_row_ids(
        dump.selectExpr(*names),
        code,
        tiebreakers,
        columns=_raw_column_expressions(columns),
    )


def _assign_ids_to_lines(
    dump: TextDump, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Assign ids before splitting lines into fields, because whole lines are much cheaper to shuffle."""
    positions = {name: position for position, name in enumerate(dump.columns)}
    fields = ["code", *(lines.field_at(positions[name]) for name in order[1:])]
    code, *tiebreakers = _sort_keys(fields, lines.first_fields)
    lines_with_ids = assign_row_ids(
        dump.lines, code, tiebreakers, columns=["line_text"]
    )
    return split_fields(
        lines_with_ids, {name: positions[name] for name in columns}, keep=["id"]
    )


def _sort_keys(fields: list[str], build_prefix: Callable[[int], str]) -> list[str]:
    """Return sort keys covering all `fields`: the leading fields individually, then two arrays to keep the plan small.

    A sort key is only evaluated when the earlier keys tie, so the array of all fields is only built for near-duplicates.
    """
    leading_keys = fields[: max(KEY_DEPTHS)]
    prefix_lengths = sorted(
        {min(len(fields), LEADING_TIEBREAK_FIELDS), len(fields)} - {len(leading_keys)}
    )
    return leading_keys + [
        f"transform({build_prefix(length)}, text -> struct(text IS NULL, text))"
        for length in prefix_lengths
    ]


def clean_value(column: str, layout: Layout) -> str:
    """Return a SQL expression that trims, fills and casts one cell or list item of `column`."""
    kind = layout.kind(column)
    parse = PARSERS.get(kind) if layout.cast_types else None
    if parse and not layout.trim_numeric:
        return parse(identifier(column))
    value = trim_cell(identifier(column), kind, layout)
    if column in layout.fill_tokens:
        value = cells.fill_empty(value, literal(layout.fill_tokens[column]))
    return parse(value) if parse else value


def build_table(
    df: DataFrame,
    columns: Sequence[str],
    layout: Layout = STANDARD_LAYOUT,
    keep: Sequence[str] = ("id",),
) -> DataFrame:
    """Build a table of the `keep` columns and the cleaned values of `columns` from raw rows.

    Each input row produces one output row per combination of its list items, or none if any of those lists is null.
    """
    for name in map(identifier, layout.of_kind(columns, ColumnKind.LIST)):
        other_columns = [other for other in map(identifier, columns) if other != name]
        df = df.selectExpr(
            *keep, *other_columns, f"explode({list_items(name, layout)}) AS {name}"
        )
    return df.selectExpr(
        *keep,
        *(
            f"{clean_value(column, layout)} AS {identifier(column)}"
            for column in columns
        ),
    )


def clean_rows(
    dump: DataFrame, columns: Sequence[str], layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the cleaned values of `columns` directly from a batch or streaming dump, without assigning ids."""
    return build_table(select_raw_columns(dump, columns), columns, layout, keep=())


def normalize_tables(
    dump_with_ids: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> dict[str, DataFrame]:
    """Build every table in the layout from the output of `assign_dump_ids`."""
    require_columns(dump_with_ids.columns, layout.columns)
    return {
        name: build_table(dump_with_ids, columns, layout)
        for name, columns in layout.tables.items()
    }
