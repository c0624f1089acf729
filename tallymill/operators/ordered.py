"""Running totals and lag over a global ordering of a table.

An unpartitioned window moves every row to one task. Instead, the table is range-partitioned, each
range is processed independently, and only one summary row per range is exchanged between them.
The order is ascending with nulls first, and the sort columns must uniquely identify each row.
Aggregate duplicates into counts first, which also prevents them from skewing one range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallymill.sources.folders import materialize

_RANGE_ID_COLUMN = "_range"
_CARRY_COLUMN = "_carried"


def _assign_range_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows and tag each with its partition ID.

    Range bounds are sampled, so the IDs are materialized before anything relies on them.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_ID_COLUMN, spark_partition_id()
        )
    )


def _join_range_carry(
    partitioned: DataFrame, summaries: DataFrame, carry: Column
) -> DataFrame:
    """Join each row to its range's carry-over value. There is one summary per shuffle partition."""
    return partitioned.join(
        broadcast(summaries.select(_RANGE_ID_COLUMN, carry.alias(_CARRY_COLUMN))),
        _RANGE_ID_COLUMN,
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Add the cumulative sum of each named measure through the current row. Nulls count as zero."""
    partitioned = _assign_range_ids(df, order_by)
    range_totals = partitioned.groupBy(_RANGE_ID_COLUMN).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    preceding_ranges = Window.orderBy(_RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = struct(
        *(F.sum(name).over(preceding_ranges).alias(name) for name in measures)
    )
    running_window = (
        Window.partitionBy(_RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: zeroifnull(col(_CARRY_COLUMN)[name])
        + F.sum(zeroifnull(value)).over(running_window)
        for name, value in measures.items()
    }
    return (
        _join_range_carry(partitioned, range_totals, carry)
        .withColumns(running_totals)
        .drop(_RANGE_ID_COLUMN, _CARRY_COLUMN)
    )


def add_previous_row_keys(
    df: DataFrame, order_by: Sequence[str], output_col: str = "previous"
) -> DataFrame:
    """Add a struct of the previous row's `order_by` columns, or null for the first row."""
    partitioned = _assign_range_ids(df, order_by)
    sort_key = struct(*order_by)
    range_max_keys = partitioned.groupBy(_RANGE_ID_COLUMN).agg(
        F.max(sort_key).alias(output_col)
    )
    carry = lag(output_col).over(Window.orderBy(_RANGE_ID_COLUMN))
    previous_in_range = lag(sort_key).over(
        Window.partitionBy(_RANGE_ID_COLUMN).orderBy(*order_by)
    )
    return (
        _join_range_carry(partitioned, range_max_keys, carry)
        .withColumn(output_col, coalesce(previous_in_range, col(_CARRY_COLUMN)))
        .drop(_RANGE_ID_COLUMN, _CARRY_COLUMN)
    )
