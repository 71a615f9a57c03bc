"""Larder: import, profile and analyse food product catalogs with Spark."""

from larder.errors import (
    ChoiceError,
    DumpError,
    LarderError,
    LayoutError,
    MissingTableError,
    MixedCatalogError,
    TrainingError,
)
from larder.layout import Layout
from larder.session import build_session

__all__ = [
    "ChoiceError",
    "DumpError",
    "LarderError",
    "Layout",
    "LayoutError",
    "MissingTableError",
    "MixedCatalogError",
    "TrainingError",
    "build_session",
]
