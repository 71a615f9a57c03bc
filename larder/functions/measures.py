"""Deterministic arithmetic for measures that must not depend on summation order."""

from __future__ import annotations

import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    get,
    greatest,
    inline,
    lit,
    split,
    struct,
    try_divide,
)

# Values are summed in bands spanning this many orders of magnitude. Scaled to its band, any double fits a decimal exactly.
_BAND_DIGITS = 8


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 where the ratio is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def exact_means(
    df: DataFrame, key_col: str, value_col: str, cap: float, scale: int = 2
) -> DataFrame:
    """Compute each key's `mean`, rounded half away from zero to `scale` places, and `within_cap`, checked before rounding.

    Finite values are treated as decimals with ten places, and keys with no finite value are omitted. A floating-point
    mean can fall on either side of the cap or a rounding boundary depending on partitioning. This one is deterministic
    at any magnitude: Spark sums each magnitude band as decimals, then each key's partial sums are merged as fractions.
    """
    exact_cap = Fraction(str(cap))
    band_factor = 10**_BAND_DIGITS

    def compute_mean_and_check_cap(bands: list[dict]) -> tuple[float, bool]:
        total = sum(
            Fraction(band["total"]) * band_factor ** band["band"] for band in bands
        )
        mean = total / sum(band["count"] for band in bands)
        units = math.floor(abs(mean) * 10**scale + Fraction(1, 2))
        return (units if mean >= 0 else -units) / 10**scale, mean <= exact_cap

    @arrow_udf("mean double, within_cap boolean")
    def merge_bands(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_mean_and_check_cap, batch.to_pylist()),
            pa.struct({"mean": pa.float64(), "within_cap": pa.bool_()}),
        )

    number_parts = split(col(value_col).cast("string"), "E")
    exponent = coalesce(get(number_parts, 1).cast("int"), lit(0))
    band = greatest(floor(exponent / _BAND_DIGITS) - 1, lit(0))
    scaled = concat_ws("E", number_parts[0], exponent - band * _BAND_DIGITS).cast(
        "decimal(38, 10)"
    )
    finite = df.filter(F.abs(value_col) < math.inf)
    sums = finite.groupBy(key_col, band.alias("band")).agg(
        F.sum(scaled).alias("total"), count("*").alias("count")
    )
    bands = sums.groupBy(key_col).agg(
        collect_list(struct("band", "total", "count")).alias("bands")
    )
    return bands.select(key_col, inline(array(merge_bands("bands"))))
