"""Gap-based sessionization of events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag

from tallymill.functions.times import floor_time, is_within_seconds
from tallymill.operators.joins import skew_join
from tallymill.sources.folders import materialize


def sessionize(
    events: DataFrame, key: str, time_col: str, category_col: str, gap_seconds: int
) -> DataFrame:
    """Group each key's events into sessions, split by gaps of more than `gap_seconds`.

    Each output row has the key, `session_start`, `session_end`, the number of `events` and the
    number of distinct `category_col` values in `kinds`.

    Time is divided into buckets as wide as the gap, so all events in a bucket share a session and
    can be aggregated before the shuffle. Only buckets are sorted, and their number per key is
    bounded by the time range, even for a hot key.
    """
    time_bounds = F.min("first").alias("first"), F.max("last").alias("last")
    bucket_stats = materialize(
        events.groupBy(
            key, floor_time(col(time_col), gap_seconds).alias("slot"), category_col
        ).agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            count("*").alias("events"),
        )
    )
    key_window = Window.partitionBy(key).orderBy("slot")
    is_new_session = ~is_within_seconds(
        lag("last").over(key_window), col("first"), gap_seconds
    )
    session_ids = (
        bucket_stats.groupBy(key, "slot")
        .agg(*time_bounds)
        .withColumn("after_pause", is_new_session)
        .select(key, "slot", count_if("after_pause").over(key_window).alias("session"))
    )
    return (
        skew_join(bucket_stats, session_ids, [key, "slot"], nulls_match=True)
        .groupBy(key, "session")
        .agg(
            *time_bounds,
            F.sum("events").alias("events"),
            count_distinct(category_col).alias("kinds")
        )
        .withColumnsRenamed({"first": "session_start", "last": "session_end"})
        .drop("session")
    )
