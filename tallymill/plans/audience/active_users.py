"""Approximate active user counts over any period, from daily HyperLogLog (HLL) sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, lit, sequence, when

from tallymill.functions.measures import estimate_distinct_count, build_hll_sketch
from tallymill.plans.audience.visits import filter_dated_visits

PERIOD_DAYS = (1, 7, 28)


def build_daily_summaries(visits: DataFrame) -> DataFrame:
    """Return each day's exact `visits` count and HLL sketch of `users`, excluding null user IDs."""
    return (
        filter_dated_visits(visits)
        .filter(col("user_id").isNotNull())
        .groupBy("visit_day")
        .agg(count("*").alias("visits"), build_hll_sketch("user_id").alias("users"))
    )


def estimate_rolling_active_users(
    summaries: DataFrame, periods: Sequence[int] = PERIOD_DAYS
) -> DataFrame:
    """Estimate distinct users over each trailing period of days, for every day in `summaries`."""
    day_offset = col("age")
    return (
        summaries.withColumn("age", explode(sequence(lit(0), lit(max(periods) - 1))))
        .groupBy(date_add("visit_day", day_offset).alias("visit_day"))
        .agg(
            F.sum(when(day_offset == 0, col("visits"))).alias("visits"),
            *(
                estimate_distinct_count(when(day_offset < days, col("users"))).alias(
                    f"users_{days}d"
                )
                for days in periods
            ),
        )
        .filter(col("visits").isNotNull())
    )
