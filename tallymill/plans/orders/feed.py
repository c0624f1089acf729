"""Parse the JSON order feed into a typed DataFrame using an explicit or inferred schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, when
from pyspark.sql.types import AtomicType, DataType, StringType, StructField, StructType

from tallymill.functions.json_lines import parse_string_fields
from tallymill.operators.rows import add_columns_with_pushdown_barrier
from tallymill.operators.summaries import build_unique_column_names
from tallymill.plans.orders.feed_schema import infer_fields

# Fields the jobs depend on. They are always read as raw strings, regardless of the schema.
TEXT_FIELDS = (
    "SessionId",
    "OrderId",
    "UpdatedAt",
    "ListOfProduct",
    "Channel",
    "ShippingFee",
)
ORDER_SCHEMA = ", ".join(f"{name} string" for name in TEXT_FIELDS)
INFER_SCHEMA = "infer"
CORRUPT_RECORD_COLUMN = "_corrupt_record"


def parse_orders(lines: DataFrame, schema: str = INFER_SCHEMA) -> DataFrame:
    """Parse each `line` into a row with one column per field of `schema` (DDL or `infer`).

    A line that is not exactly one JSON object gets null fields and is copied to `_corrupt_record`,
    which is a regular column. Values that cannot be cast to their type become null. Field names
    are case-sensitive, so `orderid` alongside `OrderId` becomes the column `orderid_2`. Schema
    inference keeps objects and arrays as JSON strings to avoid losing nested data.
    """
    field_types = (
        _infer_field_types(lines)
        if schema == INFER_SCHEMA
        else _parse_ddl_types(schema)
    )
    field_names = [
        *TEXT_FIELDS,
        *(name for name in field_types if name not in TEXT_FIELDS),
    ]
    aliases = build_unique_column_names(
        field_names, taken=("line", CORRUPT_RECORD_COLUMN)
    )
    aliased_schema = StructType(
        [StructField(alias, StringType()) for alias in aliases.values()]
    )
    order = col("order")

    def cast_field(name: str) -> Column:
        raw_value = order[aliases[name]]
        if name in TEXT_FIELDS:
            return raw_value
        is_atomic = isinstance(field_types[name], AtomicType)
        return (
            raw_value.try_cast(field_types[name])
            if is_atomic
            else from_json(raw_value, field_types[name])
        )

    return add_columns_with_pushdown_barrier(
        lines, order=parse_string_fields(col("line"), field_names).cast(aliased_schema)
    ).select(
        *(cast_field(name).alias(aliases[name]) for name in field_types),
        "line",
        when(order.isNull(), col("line")).alias(CORRUPT_RECORD_COLUMN),
    )


def _parse_ddl_types(schema: str) -> dict[str, DataType]:
    return {field.name: field.dataType for field in StructType.fromDDL(schema)}


def _infer_field_types(lines: DataFrame) -> dict[str, DataType]:
    """Infer field types in one full scan, collecting one row per field to the driver."""
    inferred_fields = sorted(infer_fields(lines).select("field", "kind").collect())
    return {
        name: (
            StringType()
            if type_name in ("struct", "array")
            else DataType.fromDDL(type_name)
        )
        for name, type_name in inferred_fields
    }
