"""Readers and writers for text files, headerless TSV and CSV reports.

A TSV row is always one line, so files are splittable and a malformed row cannot affect others.
An empty field is null. A field enclosed in double quotes is parsed as a JSON string, which can
encode tabs, line breaks and the empty string, or failing that as a CSV field with doubled inner
quotes. All other fields are read verbatim.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallymill.functions.fields import get_first_fields, matches, strip_ends
from tallymill.sources.tables import LINES_SCHEMA, SCHEMAS

# Column holding a row's reject reason; null for valid rows.
REASON_COLUMN = "reason"

# In CSV files null is an empty field and the empty string is `""`. Spark reads both as null unless
# `nullValue` is set to a sentinel that never appears in the data.
_CSV_READ_OPTIONS = {
    "escape": '"',
    "nullValue": uuid.uuid4().hex,
    "multiLine": True,
    "lineSep": "\n",
}
_CSV_WRITE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_CSV_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_NEEDS_QUOTES_PATTERN = r'\A(?:\z|["\ufeff])|[\t\n\r]'


def _lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    text = col("value")
    line = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return reader.text(path, lineSep="\n").select(line.alias("line"))


def _load_tsv(
    reader: DataFrameReader | DataStreamReader, path: str, schema: str
) -> DataFrame:
    columns = StructType.fromDDL(schema)
    fields = map(_unquote, get_first_fields(col("line"), "\t", len(columns)))
    raw_df = (
        _lines(reader, path)
        .filter(col("line") != "")
        .select(*fields)
        .toDF(*columns.names)
    )
    typed_columns = {
        column.name: col(column.name).try_cast(column.dataType) for column in columns
    }
    cast_errors = (
        when(value.isNull(), concat(lit(f"bad_{name}: "), name))
        for name, value in typed_columns.items()
    )
    return raw_df.withColumns({**typed_columns, REASON_COLUMN: coalesce(*cast_errors)})


def _unquote(field: Column) -> Column:
    decoded = from_json(concat(lit("["), field, lit("]")), "array<string>")
    return (
        when(field == "", None)
        .when(~field.startswith('"'), field)
        .when(matches(field, _JSON_STRING_PATTERN), get(decoded, 0))
        .when(
            matches(field, _CSV_QUOTED_PATTERN),
            replace(strip_ends(field), lit('""'), lit('"')),
        )
        .otherwise(field)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with LF or CRLF line endings into a single `line` column."""
    return _lines(spark.read, path)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless TSV files with the given schema, adding a reject `reason` column.

    A value that fails to cast becomes null, and the reason records its column and raw value. Lines
    may end in LF or CRLF. Empty lines are skipped, missing fields are null, and extras are ignored.
    """
    return _load_tsv(spark.read, path, schema)


def stream_input(
    spark: SparkSession,
    table_name: str,
    input_dir: str,
    files_per_batch: int | None = None,
    parquet: bool = False,
    max_age_days: int = 36_500,
) -> DataFrame:
    """Stream the input table `table_name` from files arriving in `input_dir`.

    Files are in the table's raw text or TSV format, or Parquet if `parquet` is set. Spark tracks
    file names for `max_age_days` and skips files older than that relative to the newest file. The
    default drops no late files; for streams with millions of files, set it to the maximum expected
    delay.
    """
    reader = spark.readStream.option("maxFileAge", f"{max_age_days}d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    schema = SCHEMAS[table_name]
    if parquet:
        return reader.schema(schema).parquet(input_dir)
    return (
        _lines(reader, input_dir)
        if schema == LINES_SCHEMA
        else _load_tsv(reader, input_dir, schema)
    )


def write_tsv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headerless TSV files that round-trip through `read_tsv`."""

    def encode_field(text: Column) -> Column:
        quoted = when(
            text.rlike(_NEEDS_QUOTES_PATTERN), strip_ends(to_json(array(text)))
        )
        return coalesce(quoted, text, lit(""))

    fields = (encode_field(col(name).cast("string")) for name in rows.columns)
    rows.select(concat_ws("\t", *fields)).write.mode(mode).text(path, lineSep="\n")


def write_table(rows: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a Parquet table, overwriting by default, and return a DataFrame that reads it back."""
    rows.write.parquet(path, mode=mode)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(
    report: DataFrame, path: str, order_by: Sequence[str], single_file: bool = True
) -> None:
    """Write a sorted CSV report with a header, overwriting any existing or partial output.

    A single file is written by one task, which suits aggregated reports. Otherwise the report is
    written in parallel, as files whose names follow the sort order.
    """
    if single_file:
        sorted_df = report.repartition(1).sortWithinPartitions(*order_by)
    else:
        sorted_df = report.orderBy(*order_by)
    sorted_df.write.csv(path, mode="overwrite", header=True, **_CSV_WRITE_OPTIONS)


def read_csv_report(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV report. For a single-file report, `position` is the 1-based row number."""
    report = spark.read.csv(path, schema=schema, header=True, **_CSV_READ_OPTIONS)
    return report.select((monotonically_increasing_id() + 1).alias("position"), "*")
