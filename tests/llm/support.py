"""Helpers for building small synthetic test corpora."""

import random

from larder.sources.literals import create_literal_df


def make_documents(spark, rows):
    """Create a DataFrame of `doc_id` and `text` with three partitions."""
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(3)


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words, nearly all of them distinct."""
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def replace_words(words: list[str], *positions: int, by: str = "zzz") -> list[str]:
    """Return a copy of `words` with the given positions replaced."""
    return [
        by if position in positions else word for position, word in enumerate(words)
    ]


def add_conflicting_columns(df, *names: str):
    """Add string columns that collide with an operator's internal and output columns, each set to its own name."""
    internal_columns = [
        "doc",
        "version",
        "row",
        "spans",
        "start",
        "position",
        "count",
        "a.b",
    ]
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*internal_columns, *names))
    )


def assert_extra_columns_preserved(result_df) -> None:
    """Assert that the columns from `add_conflicting_columns` are unchanged, except for operator output columns."""
    for row in result_df.collect():
        assert all(
            row[name] == name
            for name in ("doc", "version", "row", "spans", "start", "position", "a.b")
        )
