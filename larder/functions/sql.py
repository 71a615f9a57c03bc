"""Helpers for quoting identifiers and literals in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote `name` as a column or table identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def double_literal(value: float) -> str:
    """Format a finite `value` as a SQL double literal without losing precision."""
    return f"{float(value)!r}D"
