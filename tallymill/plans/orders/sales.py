"""Sales aggregates and market basket analysis for current orders."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    sort_array,
    when,
)

from tallymill.functions.measures import sum_or_zero
from tallymill.operators.cooccurrence import find_frequent_pairs, find_frequent_triples
from tallymill.sources.folders import materialize

# Per-unit amount columns, mapped to the names of their order-level totals.
_TOTAL_ALIASES = {
    "mrp": "list_value",
    "price": "paid",
    "trade_discount": "trade_savings",
    "coupon_saving": "coupon_savings",
    "promotion_saving": "promotion_savings",
}
_PRICE_TOLERANCE = 0.005


def order_totals(items: DataFrame) -> DataFrame:
    """Compute the value, savings and number of mispriced products for each order."""
    expected_price = (
        col("mrp")
        - col("trade_discount")
        - col("coupon_saving")
        - col("promotion_saving")
    )
    return items.groupBy("order_id").agg(
        count("product_id").alias("products"),
        sum_or_zero("qty").alias("pieces"),
        *(
            sum_or_zero(col("qty") * col(amount_column)).alias(total_alias)
            for amount_column, total_alias in _TOTAL_ALIASES.items()
        ),
        count_if(F.abs(col("price") - expected_price) > _PRICE_TOLERANCE).alias(
            "mispriced"
        ),
    )


def build_product_rollup(items: DataFrame) -> DataFrame:
    """Roll up orders, units and revenue by product and size, by product, and overall."""
    level = (
        when(grouping("product_id") == 1, "total")
        .when(grouping("size") == 1, "product")
        .otherwise("size")
    )
    return (
        items.filter(col("product_id").isNotNull())
        .rollup("product_id", "size")
        .agg(
            level.alias("level"),
            count_distinct("order_id").alias("order_count"),
            F.sum("qty").alias("pieces"),
            F.sum(col("price") * col("qty")).alias("revenue"),
        )
        .select("level", "product_id", "size", "order_count", "pieces", "revenue")
    )


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int, support_denominator: int
) -> DataFrame:
    """Find the product pairs and triples that meet the minimum support.

    An itemset must appear in at least `min_baskets` orders and at least 1 / `support_denominator`
    of all baskets. `lift` is its observed frequency over that expected for independent products.
    """
    basket_items = materialize(
        items.filter(col("product_id") != "")
        .select(col("order_id").alias("group"), col("product_id").alias("item"))
        .distinct()
    )
    basket_count = basket_items.select("group").distinct().count()
    min_support_count = max(min_baskets, math.ceil(basket_count / support_denominator))
    pairs = materialize(find_frequent_pairs(basket_items, min_support_count))
    triples = find_frequent_triples(basket_items, pairs, min_support_count)

    def build_itemset_columns(item_columns: str) -> list[Column]:
        expected_support = math.prod(
            col(f"{column}_groups") / basket_count for column in item_columns
        )
        return [
            array_join(sort_array(array(*item_columns)), ",").alias("products"),
            lit(len(item_columns)).alias("set_size"),
            col("shared").alias("baskets"),
            (col("shared") / basket_count / expected_support).alias("lift"),
        ]

    return pairs.select(build_itemset_columns("ab")).unionByName(
        triples.select(build_itemset_columns("abc"))
    )
