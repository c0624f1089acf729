"""Top-N rows of a table or of each group. `position` is 1-based."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def get_top_n(rows: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows. Each task keeps only its local top `n`, avoiding a full sort."""
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return rows.orderBy(*order_by).limit(n).select(position, "*")


def get_top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group.

    Spark also applies the limit before the shuffle (for `n` up to its
    `windowGroupLimitThreshold`), so even a hot group shuffles at most `n` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= n)


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the greatest row by `order_by`.

    Nulls sort lowest, and the remaining columns break ties. Partial aggregation keeps one row per
    key in each task before the shuffle.
    """
    tiebreakers = [
        column for column in rows.columns if column not in (*keys, *order_by)
    ]
    greatest = F.max(struct(*order_by, *tiebreakers)).alias("greatest")
    return (
        rows.groupBy(*keys)
        .agg(greatest)
        .select(*keys, "greatest.*")
        .select(*rows.columns)
    )
