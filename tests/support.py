"""Helpers for building small test tables and comparing results."""

import datetime as dt
import itertools
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources.tables import SCHEMAS


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as `sf0.01`."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def _to_arrow_table(rows: Iterable, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    tuples = (row if isinstance(row, tuple) else (row,) for row in rows)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in tuples],
        arrow_schema,
    )


def create_df(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_lines(path: Path, lines: Iterable[str], line_ending: str = "\n") -> str:
    """Write lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""

    def normalize_timestamp(value: object) -> object:
        is_timestamp = isinstance(value, dt.datetime)
        return value.astimezone(dt.UTC).replace(tzinfo=None) if is_timestamp else value

    return [tuple(map(normalize_timestamp, row)) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_keys, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted


def assert_rows_equal(
    df: DataFrame, expected: Sequence[tuple], ordered: bool = False
) -> None:
    """Assert that `df` has exactly the expected rows, including duplicates and value types."""
    actual_rows = collect_rows(df)
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row} in {len(actual_rows)}, expected {expected_row} in {len(expected_rows)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that `df` has the same columns and rows as `sql` run in DuckDB over `data_dir`."""
    expected = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_rows_equal(df, expected.fetchall(), ordered)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate the application being killed."""


def patch_to_fail_after(target: object, attribute: str, after_calls: int = 0):
    """Return a patch that lets a function run `after_calls` times, then raises `Stop`."""
    original = getattr(target, attribute)
    call_counter = itertools.count()

    def call_or_fail(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise Stop
        return original(*args, **kwargs)

    return mock.patch.object(target, attribute, call_or_fail)
