"""Order version history (SCD Type 2) with basket changes between consecutive versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    inline,
    lit,
    struct,
    transform,
    zeroifnull,
)

from tallymill.functions.measures import sum_or_zero
from tallymill.operators.joins import add_group_aggregates
from tallymill.operators.ordered import add_running_totals
from tallymill.plans.orders.items import nest_products
from tallymill.sources.folders import materialize

HISTORY_SCHEMA = (
    "order_id string, version int, valid_from string, valid_to string, is_current boolean, "
    "pieces bigint, pieces_added bigint, pieces_removed bigint, "
    "line string, basket array<struct<product_id string, size string, qty int>>"
)


def extract_baskets(orders: DataFrame) -> DataFrame:
    """Extract `order_id`, `valid_from`, `line` and `basket` from accepted orders."""
    basket = transform(
        "products",
        lambda product: struct(
            *(product[name].alias(name) for name in ("product_id", "size", "qty"))
        ),
    )
    return nest_products(orders).select(
        "order_id",
        col("updated_at").alias("valid_from"),
        "line",
        basket.alias("basket"),
    )


def build_order_history(versions: DataFrame) -> DataFrame:
    """Build order history in `HISTORY_SCHEMA` from deduplicated `extract_baskets` output.

    The input must include every version of the orders it covers. Versions get a global row number
    and are joined to adjacent versions on it, so an order with very many versions is not
    processed in a single task.
    """
    numbered_versions = materialize(
        add_running_totals(versions, ["order_id", "valid_from", "line"], place=lit(1))
    )
    row_number = col("place")
    join_keys = ["order_id", "place"]
    next_versions = numbered_versions.select(
        "order_id", (row_number - 1).alias("place"), struct("valid_from").alias("next")
    )
    return (
        add_group_aggregates(numbered_versions, ["order_id"], first=F.min(row_number))
        .join(next_versions, join_keys, "left")
        .join(_compute_quantity_deltas(numbered_versions), join_keys, "left")
        .select(
            "order_id",
            (row_number - col("first") + 1).cast("int").alias("version"),
            "valid_from",
            col("next.valid_from").alias("valid_to"),
            col("next").isNull().alias("is_current"),
            *(
                zeroifnull(name).alias(name)
                for name in ("pieces", "pieces_added", "pieces_removed")
            ),
            "line",
            "basket",
        )
    )


def _compute_quantity_deltas(numbered_versions: DataFrame) -> DataFrame:
    """Compute deltas by adding each quantity to its version and subtracting it from the next."""
    quantity = col("qty").cast("bigint")
    version_offset = col("step")
    product_deltas = (
        numbered_versions.select("order_id", "place", inline("basket"))
        .withColumn("step", explode(lit([0, 1])))
        .groupBy(
            "order_id",
            (col("place") + version_offset).alias("place"),
            "product_id",
            "size",
        )
        .agg(
            F.sum(quantity * (1 - version_offset)).alias("held"),
            F.sum(quantity * (1 - 2 * version_offset)).alias("change"),
        )
    )
    return product_deltas.groupBy("order_id", "place").agg(
        sum_or_zero("held").alias("pieces"),
        F.sum(greatest("change", lit(0))).alias("pieces_added"),
        F.sum(greatest(-col("change"), lit(0))).alias("pieces_removed"),
    )
