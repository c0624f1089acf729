"""Caller-supplied tables: temporary views for SQL and inline tables of literal rows."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
    replace: bool = True,
) -> DataFrame:
    """Register `tables` as temporary views and execute `statement` against them.

    `parameters` are bound to the statement's `:name` markers. A view of the same name is replaced;
    if `replace` is false, Spark raises an error instead. The views remain registered afterwards.
    """
    for name, table in tables.items():
        if replace:
            table.createOrReplaceTempView(name)
        else:
            table.createTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))


def create_inline_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows, via Arrow so it has size statistics for join planning."""
    columns = StructType.fromDDL(schema)
    values = {
        name: [row[index] for row in rows] for index, name in enumerate(columns.names)
    }
    return spark.createDataFrame(pa.table(values), columns)
