"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, sort_array, struct, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once however often it is referenced."""
    return transform(array(value), func)[0]


def deduplicate_by_key(pairs: Column) -> Column:
    """Return the last pair for each key in an array of (`key`, `value`) pairs, sorted by key."""
    indexed_pairs = transform(
        pairs,
        lambda pair, index: struct(pair["key"].alias("key"), index, pair.alias("pair")),
    )

    def keep_last_per_key(sorted_pairs: Column) -> Column:
        def is_last(entry: Column, index: Column) -> Column:
            return ~entry["key"].eqNullSafe(get(sorted_pairs, index + 1)["key"])

        return F.filter(sorted_pairs, is_last)["pair"]

    return evaluate_once(sort_array(indexed_pairs), keep_last_per_key)
