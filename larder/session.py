"""Spark session setup."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These affect performance only, never results. Only `build_session` sets them: no job changes its caller's session.
PERFORMANCE_DEFAULTS = {
    # Catalog joins are chained on one join key. AQE only splits skewed partitions in such a chain if it can add a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Whole-stage codegen over dozens of string columns produces one huge method, which the JVM JIT-compiles late or
    # never. With per-operator codegen, these stages take about a third less time.
    "spark.sql.codegen.maxFields": "32",
}

# For sessions that Larder starts itself.
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # An import compiles a few hundred classes and reuses many of them for the next table.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Per (session, config key): the original value under None, then the override from each active `session_settings` block.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_conf_overrides_lock = threading.Lock()


def apply_defaults(spark: SparkSession) -> None:
    """Set each of `PERFORMANCE_DEFAULTS` unless the session already has a value for it."""
    for key, value in PERFORMANCE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit.

    Blocks in different threads may overlap; the last one to exit restores the original value.
    """
    token = object()
    try:
        with _conf_overrides_lock:
            for key, value in settings.items():
                _conf_overrides.setdefault(
                    (spark, key), {None: spark.conf.get(key, None)}
                )[token] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _conf_overrides_lock:
            for key in settings:
                _remove_conf_override(spark, key, token)


def _remove_conf_override(spark: SparkSession, key: str, token: object) -> None:
    overrides = _conf_overrides.get((spark, key), {})
    if overrides.pop(token, None) is None:
        return
    *earlier_values, value = overrides.values()
    if not earlier_values:
        del _conf_overrides[spark, key]
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the master set by `spark-submit` is used."""
    builder = SparkSession.builder.appName("larder").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    apply_defaults(spark)
    return spark
