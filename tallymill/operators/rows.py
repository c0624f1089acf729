"""Helpers for repartitioning, replicating rows and avoiding repeated evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

COPIES_PER_CHUNK = 50_000
_CHUNK_START_COLUMN = "_first_copy"


def add_columns_with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expression, which
    would repeat the work. It does not push a filter through a generator.
    """
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline(array(struct(*aliased_cols))))


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of few splits before expensive per-row work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame before an operation that multiplies its rows.

    An explicit partition count stops adaptive query execution from coalescing small partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def repeat_rows(
    df: DataFrame, count_col: str, index: str = "copy", chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row by its `count_col` value, numbering the copies from 1 in `index`.

    Copies are generated in chunks across many tasks, so one row can expand to billions.
    """
    chunk_start = col(_CHUNK_START_COLUMN)
    num_copies = col(count_col)
    chunks = df.filter(num_copies > 0).withColumn(
        _CHUNK_START_COLUMN, explode(sequence(lit(1), num_copies, lit(chunk)))
    )
    return (
        repartition_for_fanout(chunks, *chunks.columns)
        .withColumn(
            index,
            explode(sequence(chunk_start, least(chunk_start + chunk - 1, num_copies))),
        )
        .drop(_CHUNK_START_COLUMN)
    )
