"""Cleaning and type-casting rules for individual cells of a dump.

Each rule takes and returns a SQL expression string. A dump has hundreds of columns, and passing their rules as
strings to a single `selectExpr` is about ten times faster than building them from `Column` objects.
"""

from __future__ import annotations

import string

from larder.functions.sql import literal

# Characters trimmed from both ends of a string.
EDGE_PUNCTUATION = " -;\\*?.()~[]{}"

# Validation patterns. A cast alone would also accept `1d`, `NaN` or a date without a time.
NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
INTEGER_PATTERN = r"[+-]?\d+"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\dZ"


def replace_quotes(text: str) -> str:
    """Replace double quotes with underscores and convert empty strings to null."""
    return f"""if({text} <> '', replace({text}, '"', '_'), NULL)"""


def replace_quotes_in_array(fields: str) -> str:
    """Apply `replace_quotes` to every element of an array."""
    return f"transform({fields}, field -> {replace_quotes('field')})"


def normalize_header(name: str) -> str:
    """Normalize a column name: replace double quotes and hyphens with underscores, and lowercase ASCII letters."""
    return f"""translate({name}, '"-{string.ascii_uppercase}', '__{string.ascii_lowercase}')"""


def trim_punctuation(text: str) -> str:
    """Trim leading and trailing `EDGE_PUNCTUATION` characters."""
    return f"btrim({text}, {literal(EDGE_PUNCTUATION)})"


def trim_spaces(text: str) -> str:
    """Trim only leading and trailing spaces, preserving signs and leading decimal points."""
    return f"trim({text})"


def fill_empty(text: str, fill_value: str) -> str:
    """Replace empty strings with the expression `fill_value`. Nulls stay null, and a null `fill_value` is a no-op."""
    return f"if({text} = '', coalesce({fill_value}, ''), {text})"


def split_tags(text: str) -> str:
    """Split a comma-separated list into distinct, untrimmed items, including empty ones. Null input returns null."""
    return f"array_distinct(split({text}, ','))"


def tidy_tags(text: str) -> str:
    """Split a comma-separated list, trim each item, and drop duplicate and empty items."""
    return f"array_remove(array_distinct(transform(split({text}, ','), item -> {trim_punctuation('item')})), '')"


def parse_number(text: str) -> str:
    """Parse a decimal string as a finite double, returning null if it is invalid."""
    # Multiplying by zero turns an overflow such as 1e999 into NaN, while finite values are unchanged.
    number = f"try_cast({text} AS DOUBLE)"
    return _when_matches(text, NUMBER_PATTERN, f"nanvl({number} + 0 * {number}, NULL)")


def parse_integer(text: str) -> str:
    """Parse a string as a 32-bit integer, returning null if it is invalid."""
    return _when_matches(text, INTEGER_PATTERN, f"try_cast({text} AS INT)")


def parse_time(text: str) -> str:
    """The UTC instant that the text spells in the form 2021-03-04T05:06:07Z, or null."""
    return _when_matches(text, TIMESTAMP_PATTERN, f"try_cast({text} AS TIMESTAMP_LTZ)")


def _when_matches(text: str, pattern: str, value: str) -> str:
    anchored_pattern = literal(rf"\A *{pattern} *\z")
    return f"CASE WHEN {text} RLIKE {anchored_pattern} THEN {value} END"
