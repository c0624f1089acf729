"""Audits of the four-table join for dropped rows, fan-out and key collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallymill.functions.measures import sum_or_zero
from tallymill.operators.joins import skew_join
from tallymill.plans.bookstore.joins import build_address_key, join_books


def _add_address_counts(customer_keys: DataFrame, addresses: DataFrame) -> DataFrame:
    address_counts = addresses.groupBy("customer_key").agg(
        count("*").alias("address_rows")
    )
    return skew_join(customer_keys, address_counts, ["customer_key"], "left").fillna(
        {"address_rows": 0}
    )


def classify_join_outcomes(
    customers: DataFrame, purchases: DataFrame, books: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Aggregate all purchases by `outcome`: unmatched (by reason), matched once or duplicated."""
    purchase_totals = (
        join_books(purchases, books, "left")
        .groupBy(
            col("customer_id").alias("cust_id"),
            col("isbn").isNotNull().alias("has_book"),
        )
        .agg(count("*").alias("purchases"), F.sum("price").alias("revenue"))
    )
    customer_keys = customers.select(
        "cust_id", build_address_key().alias("customer_key")
    )
    has_book = col("has_book")
    address_rows = col("address_rows")
    outcome = (
        when(address_rows.isNull(), "no_customer")
        .when(~has_book, "no_book")
        .when(address_rows == 0, "no_address")
        .when(address_rows == 1, "one_address")
        .otherwise("many_addresses")
    )
    return (
        purchase_totals.join(
            _add_address_counts(customer_keys, addresses), "cust_id", "left"
        )
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("purchases").alias("purchases"),
            sum_or_zero("revenue").alias("revenue"),
            sum_or_zero(when(has_book, col("purchases") * address_rows)).alias(
                "joined_rows"
            ),
        )
    )


def find_key_collisions(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the customers who share an address join key with another customer."""
    customer_keys = customers.select(
        "cust_id", build_address_key().alias("customer_key")
    )
    key_counts = customer_keys.groupBy("customer_key").agg(
        count("*").alias("customers")
    )
    collisions = customer_keys.join(
        key_counts.filter(col("customers") > 1), "customer_key"
    )
    return _add_address_counts(collisions, addresses).select(
        "cust_id", "customer_key", "customers", "address_rows"
    )
