"""SQL expressions for parsing `line_text`, a line of unquoted tab-separated fields."""

from __future__ import annotations

from larder.functions import cells

FIELDS = r"split(line_text, '\t')"
FIELD_COUNT = (
    r"octet_length(line_text) - octet_length(replace(line_text, '\t', '')) + 1"
)
RAW_FIELDS = cells.replace_quotes_in_array(FIELDS)
HEADER_NAMES = f"transform({FIELDS}, name -> {cells.normalize_header('name')})"


def field_at(index: int) -> str:
    """Extract the field at zero-based `index` without splitting the whole line, and apply `replace_quotes`."""
    return cells.replace_quotes(
        rf"substring_index(substring_index(line_text, '\t', {index + 1}), '\t', -1)"
    )


def first_fields(count: int) -> str:
    """Extract the first `count` fields as an array, applying `replace_quotes` to each."""
    return cells.replace_quotes_in_array(
        rf"split(substring_index(line_text, '\t', {count}), '\t')"
    )
