"""Deduplicate resent orders, keeping only the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallymill.operators.ranking import greatest_per_key
from tallymill.plans.orders import items
from tallymill.plans.orders.feed import ORDER_SCHEMA
from tallymill.sources.output import accepted, add_reject_reason

CURRENT_ITEM_COLUMNS = (
    "order_id",
    "position",
    "session_id",
    "updated_at",
    *items.PRODUCT_COLUMNS,
)


def validate_keyed_orders(
    lines: DataFrame, schema: str = ORDER_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Run `validate_orders` and also reject orders without an ID, since they cannot be updated."""
    orders = items.validate_orders(lines, schema=schema, keep=keep)
    return add_reject_reason(orders, when(col("order_id").isNull(), "no_order_id"))


def current_versions(orders: DataFrame) -> DataFrame:
    """Return the latest version for each order ID, breaking ties by the raw line text."""
    return greatest_per_key(orders, ["order_id"], ["updated_at", "line"])


def current_items(lines: DataFrame) -> DataFrame:
    """Return one row per product in the latest version of each order."""
    latest_orders = current_versions(accepted(validate_keyed_orders(lines)))
    return items.explode_products(latest_orders).select(*CURRENT_ITEM_COLUMNS)
