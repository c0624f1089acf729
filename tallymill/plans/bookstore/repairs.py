"""Fuzzy matching of orphan address keys to customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    left,
    length,
    levenshtein,
    lit,
    rank,
    substr,
    zeroifnull,
)

from tallymill.functions.fields import ascii_lower
from tallymill.operators.joins import skew_join
from tallymill.plans.bookstore.joins import build_address_key
from tallymill.sources.folders import materialize


def fuzzy_match_orphan_keys(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Match each orphan `customer_key` to a customer by ID prefix and closest name.

    `distance` is the Levenshtein distance between the name and the rest of the key, ignoring ASCII
    case. Ties resolve to the greatest ID and are flagged as `ambiguous`. Keys are split at every
    distinct ID length so that candidates can be found with an equi-join.
    """
    orphan_keys = materialize(
        addresses.dropna(subset="customer_key")
        .groupBy("customer_key")
        .agg(count("*").alias("address_rows"))
        .join(
            customers.select(build_address_key().alias("customer_key")),
            "customer_key",
            "left_anti",
        )
    )
    normalized_key = ascii_lower(col("customer_key"))
    prefix_length = col("cut")
    key_splits = (
        orphan_keys.withColumn(
            "id_lengths", customers.agg(collect_set(length("cust_id"))).scalar()
        )
        .withColumn("cut", explode("id_lengths"))
        .filter(prefix_length <= length("customer_key"))
        .select(
            "customer_key",
            left(normalized_key, prefix_length).alias("id"),
            substr(normalized_key, prefix_length + 1).alias("rest"),
        )
    )
    normalized_customers = customers.select(
        "cust_id",
        ascii_lower(col("cust_id")).alias("id"),
        ascii_lower(coalesce("cust_name", lit(""))).alias("name"),
    )
    best_matches = (
        skew_join(key_splits, normalized_customers, ["id"])
        .withColumn("distance", levenshtein("rest", "name"))
        .withColumn(
            "rank", rank().over(Window.partitionBy("customer_key").orderBy("distance"))
        )
        .filter(col("rank") == 1)
        .groupBy("customer_key", "distance")
        .agg(F.max("cust_id").alias("cust_id"), count("*").alias("ties"))
    )
    is_ambiguous = (zeroifnull("ties") > 1).alias("ambiguous")
    return orphan_keys.join(best_matches, "customer_key", "left").select(
        *orphan_keys.columns, "cust_id", "distance", is_ambiguous
    )
