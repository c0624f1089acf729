"""Incremental sales aggregates per day and channel, with support for retracting orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    floor,
    lit,
    log,
    transform,
    zeroifnull,
)

from tallymill.functions.fields import parse_decimal
from tallymill.functions.times import parse_timestamp_seconds, utc_day
from tallymill.operators.summaries import sum_by
from tallymill.plans.orders.items import nest_products

FIELDS = ("Channel", "ShippingFee")
DAY_CHANNEL_KEYS = ("sales_day", "channel")
SALES_SCHEMA = (
    "sales_day date, channel string, order_count bigint, pieces bigint, "
    "revenue double, shipping_fees double"
)
_MONEY_COLUMNS = ("revenue", "shipping_fees")


def compute_order_sales(orders: DataFrame) -> DataFrame:
    """Compute each order version's contribution to its day and channel totals.

    `orders` must include the columns in `FIELDS`.
    """

    def sum_array(values: Column, zero: Column) -> Column:
        return aggregate(values, zero, lambda acc, x: acc + zeroifnull(x))

    line_totals = transform(
        "products", lambda product: product["price"] * product["qty"]
    )
    return nest_products(orders).select(
        "order_id",
        "updated_at",
        "line",
        utc_day(parse_timestamp_seconds(col("updated_at"))).alias("sales_day"),
        col("Channel").alias("channel"),
        lit(1).cast("bigint").alias("order_count"),
        sum_array(col("products.qty"), lit(0).cast("bigint")).alias("pieces"),
        sum_array(line_totals, lit(0.0)).alias("revenue"),
        zeroifnull(parse_decimal(col("ShippingFee"))).alias("shipping_fees"),
    )


def compute_sales_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compute aggregate deltas from the `compute_order_sales` rows before and after a load.

    Amounts are bucketed by `magnitudes` (powers of 1000) and summed separately. Otherwise a very
    large mistyped price would permanently erase other orders' cents through floating-point
    precision loss, even after it was retracted.
    """

    def get_signed_changes(df: DataFrame, other_df: DataFrame, sign: int) -> DataFrame:
        return df.join(other_df, ["order_id", "line"], "left_anti").select(
            *DAY_CHANNEL_KEYS,
            array(*(floor(log(1000.0, F.abs(name))) for name in _MONEY_COLUMNS)).alias(
                "magnitudes"
            ),
            *(
                (sign * col(name)).alias(name)
                for name in ("order_count", "pieces", *_MONEY_COLUMNS)
            ),
        )

    deltas_df = get_signed_changes(after_df, before_df, 1).union(
        get_signed_changes(before_df, after_df, -1)
    )
    return sum_by(deltas_df, [*DAY_CHANNEL_KEYS, "magnitudes"])


def summed_sales(changes: DataFrame) -> DataFrame:
    """Sum all accumulated deltas, dropping groups whose net order count is zero."""
    return sum_by(changes, [*DAY_CHANNEL_KEYS, "magnitudes"]).filter(
        col("order_count") != 0
    )
