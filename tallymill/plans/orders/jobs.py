"""Entry points for the order jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tallymill.plans.orders import feed, feed_schema, items, sales, versions
from tallymill.sources.files import read_lines
from tallymill.sources.folders import materialize
from tallymill.sources.output import RunOutput
from tallymill.sources.tables import read_table


def explode_order_items(
    spark: SparkSession,
    orders_path: str,
    output_dir: str | None = None,
    fail_on_rejects: bool = False,
    schema: str = feed.ORDER_SCHEMA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode JSON Lines orders into one typed row per product, defaulting missing attributes.

    `schema` is a DDL string for the order fields, or `infer`. Fields listed in `keep` are added to
    each row.
    """
    return _split_valid_and_rejected(
        orders_path, RunOutput(spark, output_dir, fail_on_rejects), False, schema, keep
    )


def explode_order_items_strict(
    spark: SparkSession,
    orders_path: str,
    output_dir: str | None = None,
    fail_on_rejects: bool = False,
    schema: str = feed.ORDER_SCHEMA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode JSON Lines orders into one typed row per product, rejecting incomplete orders.

    `schema` is a DDL string for the order fields, or `infer`. Fields listed in `keep` are added to
    each row.
    """
    return _split_valid_and_rejected(
        orders_path, RunOutput(spark, output_dir, fail_on_rejects), True, schema, keep
    )


def _split_valid_and_rejected(
    orders_path: str, output: RunOutput, strict: bool, schema: str, keep: Sequence[str]
) -> DataFrame:
    """Quarantine rejected lines and return the items of valid orders.

    Results are materialized so each line is parsed and validated once. The raw line is stored
    only for rejected rows.
    """
    validated_orders = items.validate_orders(
        read_lines(output.spark, orders_path), strict, schema, keep
    )
    materialized_orders = materialize(
        validated_orders.withColumn("line", when(isnotnull("reason"), col("line")))
    )
    output.quarantine(items.get_rejected_lines(materialized_orders), "order_feed")
    return items.order_items(materialized_orders, keep)


def read_orders(
    spark: SparkSession, orders_path: str, schema: str = feed.INFER_SCHEMA
) -> DataFrame:
    """Read JSON Lines order files into a DataFrame, inferring the schema unless one is given.

    Returns one row per `line`. Lines that are not JSON objects are copied to `_corrupt_record`.
    """
    return feed.parse_orders(read_lines(spark, orders_path), schema)


def order_feed_schema(spark: SparkSession, orders_path: str) -> DataFrame:
    """Return the top-level fields of JSON Lines orders with their types and non-null counts."""
    return feed_schema.infer_fields(read_lines(spark, orders_path))


def order_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return strict-mode rejects, flagging those that lenient mode accepts."""
    validated_orders = items.validate_orders(
        read_table(spark, data_dir, "order_feed"), strict=True
    )
    rejects = items.get_rejected_lines(validated_orders).withColumn(
        "lenient_accepts", col("reason").isin(*items.STRICT_ONLY_REASONS)
    )
    return RunOutput(spark, output_dir).quarantine(rejects, "order_feed")


def current_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product in the latest version of each order."""
    return versions.current_items(read_table(spark, data_dir, "order_feed"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value, savings and number of mispriced products for each order."""
    return sales.order_totals(current_order_items(spark, data_dir))


def product_size_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, units and revenue by product and size, with subtotals and a grand total."""
    return sales.build_product_rollup(current_order_items(spark, data_dir))


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 5, one_in: int = 1000
) -> DataFrame:
    """Find pairs and triples of products that are frequently ordered together."""
    return sales.find_frequent_itemsets(
        current_order_items(spark, data_dir), min_baskets, one_in
    )
