"""Generic counts, pivots and data distribution profiles."""

import itertools
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    spark_partition_id,
    try_divide,
    zeroifnull,
)

from tallymill.operators.joins import add_group_aggregates
from tallymill.operators.ranking import get_top_n


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum every other column, keeping the column names."""
    sums = (
        F.sum(column).alias(column) for column in rows.columns if column not in keys
    )
    return rows.groupBy(*keys).agg(*sums)


def count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return a single row with the row count of each named table."""
    tagged = (
        table.select(lit(index).alias("table"))
        for index, table in enumerate(tables.values())
    )
    counts = (
        count_if(col("table") == index).alias(name) for index, name in enumerate(tables)
    )
    return union_by_name(*tagged).agg(*counts)


def get_most_frequent_values(rows: DataFrame, column: str, n: int) -> DataFrame:
    """Return the `n` most frequent values as strings, with their share of rows. Includes null."""
    value_counts = rows.groupBy(column).agg(count("*").alias("row_count"))
    string_counts = value_counts.select(
        col(column).cast("string").alias("key_value"), "row_count"
    )
    top_values = get_top_n(string_counts, [desc("row_count"), "key_value"], n)
    return top_values.withColumn(
        "share", col("row_count") / rows.agg(count("*")).scalar()
    )


def get_partition_sizes(rows: DataFrame) -> DataFrame:
    """Return each partition's row count, share and ratio to the mean, including empty ones."""
    non_empty_counts = rows.groupBy(spark_partition_id().alias("partition_id")).count()
    partition_ids = rows.sparkSession.range(
        rows.rdd.getNumPartitions(), numPartitions=1
    ).select(col("id").cast("int").alias("partition_id"))
    sizes = partition_ids.join(non_empty_counts, "partition_id", "left").select(
        "partition_id", zeroifnull("count").alias("row_count")
    )
    return add_group_aggregates(
        sizes, [], total=F.sum("row_count"), mean=avg("row_count")
    ).select(
        "partition_id",
        "row_count",
        try_divide("row_count", "total").alias("share"),
        try_divide("row_count", "mean").alias("times_mean"),
    )


def pivot_sums(
    rows: DataFrame,
    key: str,
    pivot_col: str,
    measures: Sequence[str],
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one row per key, with a `<value>_<measure>` sum for each pivot value and measure.

    Empty cells are null. If `values` is omitted, an extra pass collects them, and fails if there
    are more than `spark.sql.pivotMaxValues`.
    """
    values = (
        _collect_pivot_values(rows, pivot_col)
        if values is None
        else list(dict.fromkeys(values))
    )
    prefixes = build_unique_column_names(
        sorted(values, key=lambda value: not re.fullmatch("[a-z0-9_]+", value))
    )
    pivoted = rows.groupBy(key).pivot(pivot_col, values).agg(*map(F.sum, measures))
    return pivoted.toDF(
        key, *(f"{prefixes[value]}_{name}" for value in values for name in measures)
    )


def _collect_pivot_values(rows: DataFrame, pivot_col: str) -> list[str]:
    max_values = int(rows.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_rows = (
        rows.select(pivot_col)
        .dropna()
        .distinct()
        .orderBy(pivot_col)
        .take(max_values + 1)
    )
    if len(distinct_rows) > max_values:
        raise ValueError(
            f"{pivot_col} has over {max_values} values. Name those to pivot on."
        )
    return [value for (value,) in distinct_rows]


def build_unique_column_names(
    values: Sequence[str], taken: Sequence[str] = ()
) -> Mapping[str, str]:
    """Map each value to a unique, sanitized column name.

    Spark column names are case-insensitive, so `Rock` after `rock` becomes `Rock_2`.
    """
    column_names = {}
    used_names = {name.casefold() for name in taken}
    for value in values:
        base_name = re.sub(r"\W", "_", value) or "blank"
        candidates = itertools.chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in itertools.count(2))
        )
        column_names[value] = next(
            candidate
            for candidate in candidates
            if candidate.casefold() not in used_names
        )
        used_names.add(column_names[value].casefold())
    return column_names
