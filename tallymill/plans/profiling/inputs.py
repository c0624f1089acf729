"""Line quality and key skew across the input tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tallymill.functions.measures import sum_or_zero
from tallymill.operators.summaries import get_most_frequent_values, union_by_name


def profile_line_quality(lines: DataFrame, error_expr: Column) -> DataFrame:
    """Return one row counting duplicates and, by `error_expr`, valid, short and invalid lines."""
    line_count = col("count")
    error_type = col("fault")
    return (
        lines.groupBy("line")
        .count()
        .select(line_count, error_expr.alias("fault"))
        .agg(
            sum_or_zero(line_count).alias("total_lines"),
            sum_or_zero(when(error_type.isNull(), line_count)).alias("usable_lines"),
            sum_or_zero(when(error_type == "short", line_count)).alias("short_lines"),
            sum_or_zero(when(error_type == "invalid", line_count)).alias(
                "invalid_lines"
            ),
            sum_or_zero(line_count - 1).alias("repeated_lines"),
        )
    )


def profile_key_skew(keys: Mapping[str, DataFrame], top_n: int) -> DataFrame:
    """Return each key's `top_n` most frequent values. `keys` maps `table.column` to its table."""
    profiles = []
    for key, df in keys.items():
        top_values = get_most_frequent_values(df, key.partition(".")[2], top_n)
        profiles.append(top_values.select(lit(key).alias("key_column"), "*"))
    return union_by_name(*profiles)
