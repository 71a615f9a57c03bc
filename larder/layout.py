"""Table definitions and column parsing options for importing a dump."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum

from larder.errors import LayoutError
from larder.nutrients import NUTRIENTS

DEFAULT_LANGUAGE = "fr"

# Tables in the standard catalog, mapped to the dump columns each contains in addition to `id`.
STANDARD_TABLES = {
    "product_infos": (
        "code",
        "url",
        "product_name",
        "abbreviated_product_name",
        "generic_name",
        "owner",
        "image_url",
    ),
    "brands_infos": ("brands_tags", "brand_owner"),
    "metadata_infos": (
        "creator",
        "created_datetime",
        "last_modified_datetime",
        "last_modified_by",
        "last_updated_datetime",
        "last_image_datetime",
    ),
    "nova_infos": ("nova_group", "pnns_groups_1", "pnns_groups_2"),
    "environmental_infos": (
        "environmental_score_grade",
        "environmental_score_score",
        "carbon_footprint_100g",
        "carbon_footprint_from_meat_or_fish_100g",
    ),
    "nutritional_infos": ("nutriscore_grade", "nutriscore_score"),
    "categories": ("categories_tags",),
    "origins": ("origins_tags",),
    "labels": ("labels_tags",),
    "purchase_places": ("countries_{language}",),
    "ingredients": ("ingredients_tags",),
    "ingredients_anal": ("ingredients_analysis_tags",),
    "packaging": ("packaging_tags",),
    "nutrient_tags": ("nutrient_levels_tags",),
    "allergens": ("allergens",),
    "traces": ("traces_tags",),
    "additives": ("additives_tags",),
    "food_groups": ("food_groups_tags",),
    "nutritional_values": NUTRIENTS,
}

# Input tables for the studies and the grade model.
STUDY_TAG_TABLES = (
    "brands_infos",
    "categories",
    "origins",
    "purchase_places",
    "ingredients",
    "additives",
)
STUDY_TABLES = (
    "product_infos",
    "nutritional_infos",
    "environmental_infos",
    "nutritional_values",
    *STUDY_TAG_TABLES,
)

# Dump columns that contain comma-separated lists, in column order.
LIST_COLUMNS = """
    brands_tags categories categories_tags categories_{language} origins origins_tags origins_{language}
    labels labels_tags labels_{language} countries countries_tags countries_{language}
    traces traces_tags traces_{language} states states_tags states_{language}
    packaging packaging_tags packaging_{language} packaging_text emb_codes emb_codes_tags
    manufacturing_places_tags cities_tags purchase_places stores ingredients_tags ingredients_analysis_tags
    allergens additives_tags additives_{language} food_groups_tags food_groups_{language}
    nutrient_levels_tags data_quality_errors_tags popularity_tags
"""

# Placeholders for values that are empty after trimming. Nulls are never filled.
FILL_TOKENS = {
    "no_nutrition_data": "null",
    "pnns_groups_1": "unknown",
    "pnns_groups_2": "unknown",
    "nutriscore_grade": "unknown",
    "environmental_score_grade": "unknown",
}


class ColumnKind(Enum):
    """Logical type of a dump column."""

    TEXT = "text"
    LIST = "list"
    NUMBER = "number"
    INTEGER = "integer"
    TIME = "time"


TYPED_KINDS = (ColumnKind.NUMBER, ColumnKind.INTEGER, ColumnKind.TIME)


@dataclass(frozen=True)
class Layout:
    """Table definitions and cleaning options for a dump.

    Attributes:
        tables: Mapping of table name to dump columns.
        list_columns: Columns to split on commas and explode into one row per item.
        fill_tokens: Per-column placeholders for values that are empty after trimming.
        cast_types: Whether to cast numbers and timestamps. Malformed values then become null.
        trim_numeric: Whether to also trim edge punctuation from numbers and timestamps, which turns -5 into 5.
        tidy_tags: Whether to drop list items that are empty or duplicated after trimming.
    """

    tables: Mapping[str, tuple[str, ...]]
    list_columns: frozenset[str]
    fill_tokens: Mapping[str, str] = field(default_factory=FILL_TOKENS.copy)
    cast_types: bool = True
    trim_numeric: bool = False
    tidy_tags: bool = False

    def __post_init__(self) -> None:
        if not self.tables:
            raise LayoutError("a layout needs at least one table")
        for name, columns in self.tables.items():
            if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
                raise LayoutError(f"{name!r} is not a valid table name")
            if not columns or "id" in columns or len(set(columns)) < len(columns):
                raise LayoutError(
                    f"table {name} needs one or more distinct columns other than id"
                )

    @classmethod
    def of(
        cls,
        tables: Mapping[str, Iterable[str]],
        language: str = DEFAULT_LANGUAGE,
        **options,
    ) -> Layout:
        """Create a layout from `tables`, substituting `language` for `{language}` in column names."""
        localised_tables = {
            name: tuple(column.replace("{language}", language) for column in columns)
            for name, columns in tables.items()
        }
        return cls(
            localised_tables,
            frozenset(LIST_COLUMNS.replace("{language}", language).split()),
            **options,
        )

    @classmethod
    def standard(cls, language: str = DEFAULT_LANGUAGE, **options) -> Layout:
        """Create the layout for the standard 19-table catalog."""
        return cls.of(STANDARD_TABLES, language, **options)

    @classmethod
    def from_text(
        cls, text: str, language: str = DEFAULT_LANGUAGE, **options
    ) -> Layout:
        """Parse a layout from text in which each line is a table name followed by its columns."""
        lines = [line.split() for line in text.splitlines() if line.strip()]
        tables = {name: columns for name, *columns in lines}
        if len(tables) < len(lines):
            raise LayoutError("a layout names the same table twice")
        return cls.of(tables, language, **options)

    @classmethod
    def resolve(
        cls, layout: Layout | str | None, language: str = DEFAULT_LANGUAGE
    ) -> Layout:
        """Return a `Layout` unchanged, parse a string, or fall back to the standard layout for `None`."""
        if isinstance(layout, Layout):
            return layout
        return (
            cls.standard(language)
            if layout is None
            else cls.from_text(layout, language)
        )

    def only(self, *names: str) -> Layout:
        """Return a copy containing only the named tables."""
        return replace(self, tables={name: self.tables[name] for name in names})

    def all_text(self) -> Layout:
        """Return a copy in the legacy untyped format, which trims all values as text and splits barcodes on commas."""
        return replace(
            self,
            list_columns=self.list_columns | {"code"},
            cast_types=False,
            trim_numeric=True,
        )

    @property
    def columns(self) -> list[str]:
        """Distinct dump columns used across all tables."""
        return list(
            dict.fromkeys(
                column for columns in self.tables.values() for column in columns
            )
        )

    def kind(self, column: str) -> ColumnKind:
        """Infer a column's kind from its exact name or suffix, defaulting to text."""
        if column in self.list_columns:
            return ColumnKind.LIST
        if column == "nova_group":
            return ColumnKind.INTEGER
        if column.endswith(("_100g", "_score")):
            return ColumnKind.NUMBER
        return ColumnKind.TIME if column.endswith("_datetime") else ColumnKind.TEXT

    def of_kind(self, columns: Iterable[str], *kinds: ColumnKind) -> list[str]:
        """Filter `columns` to those matching any of the given kinds."""
        return [column for column in columns if self.kind(column) in kinds]


STANDARD_LAYOUT = Layout.standard()


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise `LayoutError` if any required column is missing from the dump."""
    missing = sorted(set(required).difference(available))
    if missing:
        raise LayoutError(f"the dump lacks these columns: {', '.join(missing)}")
