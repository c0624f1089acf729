"""Validate orders and explode them into one typed row per product.

Each input line is accepted or rejected as a whole. Lenient mode fills missing attributes with
defaults; strict mode rejects the order instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, struct, transform, when

from tallymill.functions import product_lists
from tallymill.plans.orders.feed import (
    CORRUPT_RECORD_COLUMN,
    ORDER_SCHEMA,
    parse_orders,
)
from tallymill.sources.output import accepted, get_rejected_rows

# Order fields used by the jobs, mapped to their column names.
ORDER_FIELDS = {
    "SessionId": "session_id",
    "OrderId": "order_id",
    "UpdatedAt": "updated_at",
    "ListOfProduct": "product_list",
}
PRODUCT_COLUMNS = tuple(attribute.column for attribute in product_lists.ATTRIBUTES)

STRICT_ONLY_REASONS = ("missing_key", "bare_key")


def validate_orders(
    lines: DataFrame,
    strict: bool = False,
    schema: str = ORDER_SCHEMA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each `line` with its order fields and its first reject `reason`, if any.

    `lines` is parsed with `schema` unless it is already the output of `parse_orders`.
    `keep` lists extra fields to pass through. Fields missing from the schema are null.
    """
    orders = (
        lines if CORRUPT_RECORD_COLUMN in lines.columns else parse_orders(lines, schema)
    )

    def get_column_or_null(name: str) -> Column:
        return col(name) if name in orders.columns else lit(None).cast("string")

    aliases = {
        **ORDER_FIELDS,
        **{name: name for name in keep if name not in ORDER_FIELDS},
    }
    reason = _get_order_reject_reason(
        get_column_or_null("ListOfProduct"), strict
    ).alias("reason")
    return orders.select(
        "line",
        *(get_column_or_null(name).alias(alias) for name, alias in aliases.items()),
        reason,
    )


def _get_order_reject_reason(product_list: Column, strict: bool) -> Column:
    reason = (
        when(col(CORRUPT_RECORD_COLUMN).isNotNull(), "not_json")
        .when(product_lists.is_standard(product_list), None)
        .when(product_lists.is_too_short(product_list), "short_list")
        .when(product_lists.has_invalid_value(product_list), "bad_value")
    )
    if strict:
        reason = reason.when(product_lists.has_missing_key(product_list), "missing_key")
        reason = reason.when(
            product_lists.has_key_without_value(product_list), "bare_key"
        )
    return reason


def get_rejected_lines(validated_orders: DataFrame) -> DataFrame:
    """Return the `line` and `reason` of each order that failed validation."""
    return get_rejected_rows(validated_orders).select("line", "reason")


def _get_product_records() -> Column:
    """Split an order's product list into records. A null list yields a single null record."""
    product_list = col("product_list")
    return when(product_list.isNull(), array(lit(None))).otherwise(
        product_lists.split_records(product_list)
    )


def explode_products(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per product, with its 1-based `position` and attributes."""
    return orders.select(
        "*", posexplode(_get_product_records()).alias("place", "record")
    ).select(
        *orders.columns,
        (col("place") + 1).alias("position"),
        *product_lists.parse_product_columns(col("record")),
    )


def nest_products(orders: DataFrame) -> DataFrame:
    """Replace `product_list` with a `products` array holding the fields `explode_products` adds."""

    def parse_product(record: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("position"), *product_lists.parse_product_columns(record)
        )

    return orders.withColumn(
        "products", transform(_get_product_records(), parse_product)
    ).drop("product_list")


def order_items(validated_orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the products of accepted orders plus the `keep` fields, without deduplicating."""
    extra_columns = (col(ORDER_FIELDS.get(name, name)).alias(name) for name in keep)
    return explode_products(accepted(validated_orders)).select(
        "session_id", "order_id", *PRODUCT_COLUMNS, *extra_columns
    )
