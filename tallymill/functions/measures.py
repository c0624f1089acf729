"""Sums, percentages and approximate distinct counts with consistent null handling for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

# 2**14 registers give a standard error under 1% and use at most 16 KB, far less at low cardinality.
_HLL_LG_CONFIG_K = 14


def sum_or_zero(values: Column | str) -> Column:
    """Sum the non-null values, or return 0 if there are none."""
    return zeroifnull(F.sum(values))


def percent(
    numerator: Column | str, denominator: Column | str, scale: int = 2
) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0.

    The result is rounded half up. The division is done first, in double precision, so 23 out of 160
    gives 14.37.
    """
    return F.round(try_divide(numerator, denominator) * 100, scale)


def build_hll_sketch(values: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch that can be stored and merged.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return hll_sketch_agg(when(isnotnull(values), xxhash64(values)), _HLL_LG_CONFIG_K)


def estimate_distinct_count(sketches: Column | str) -> Column:
    """Merge sketches and estimate their combined distinct count, or return 0 if there are none."""
    return hll_sketch_estimate(hll_union_agg(sketches))
