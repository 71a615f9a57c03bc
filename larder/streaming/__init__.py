"""Structured Streaming jobs that process incoming dump files."""

from larder.streaming.jobs import (
    stream_grade_scoring,
    stream_import_tags,
    stream_latest_products,
    stream_value_profile,
)

__all__ = [
    "stream_grade_scoring",
    "stream_import_tags",
    "stream_latest_products",
    "stream_value_profile",
]
