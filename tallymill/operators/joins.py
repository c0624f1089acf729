"""Skew-tolerant joins of detail rows to per-key aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join `rows` to `lookup`, splitting hot keys of `rows` across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and the next operator does not rely on the join's partitioning. A join next to an
    aggregate on the same keys meets neither condition, and sends a hot key to one task. Wrapping
    each join key in an identity expression gives the join its own shuffles. A lookup that Spark
    considers small is still broadcast.

    `how` is inner, left, left_semi or left_anti. `nulls_match` enables null-safe equality.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = []
    for left_key, right_key in key_aliases.items():
        left = greatest(left_key, left_key)
        right = greatest(right_key, right_key)
        conditions.append(left.eqNullSafe(right) if nulls_match else left == right)
    if not nulls_match and how in ("inner", "left_semi"):
        # Drop null keys before the shuffle; Spark cannot infer this filter from the wrapped keys.
        conditions += [col(key).isNotNull() for key in keys]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def add_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's group, or over all rows if there are no keys.

    This is equivalent to a window aggregate, but never moves a whole group to one task. It reads
    `rows` twice, so the input should be materialized or cheap to compute. Null keys form a group.
    """
    if not keys:
        return rows.withColumns(
            {
                name: rows.agg(aggregate).scalar()
                for name, aggregate in aggregates.items()
            }
        )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return skew_join(rows, rows.groupBy(*keys).agg(*agg_exprs), keys, nulls_match=True)
