"""Daily visit aggregates and per-user running and rolling averages.

Visits are aggregated per user and day before any window function, so even the most active user's
window partition has at most one row per day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, try_divide, unix_date

from tallymill.functions.times import parse_day

VISIT_SUMS_SCHEMA = "visits bigint, timed_visits bigint, minutes bigint"


def visit_day() -> Column:
    """Parse `visited_on`, returning null unless it is a valid yyyy-MM-dd date."""
    return parse_day(col("visited_on"))


def filter_dated_visits(visits: DataFrame) -> DataFrame:
    """Add `visit_day` and drop visits without a valid date."""
    return visits.withColumn("visit_day", visit_day()).filter(
        col("visit_day").isNotNull()
    )


def build_visit_aggregates() -> list[Column]:
    """Return additive aggregates from which the mean time spent can be derived."""
    return [
        count("*").alias("visits"),
        count("time_spent").alias("timed_visits"),
        F.sum("time_spent").alias("minutes"),
    ]


def aggregate_visits(visits: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `visits`, `timed_visits` and `minutes` for each group."""
    return visits.groupBy(*keys).agg(*build_visit_aggregates())


def compute_mean_time_spent(window: WindowSpec) -> Column:
    """Compute the mean time per visit over a window of `aggregate_visits` rows.

    The result is null if no visit has a duration.
    """
    return try_divide(F.sum("minutes").over(window), F.sum("timed_visits").over(window))


def compute_user_running_means(visits: DataFrame) -> DataFrame:
    """Compute each user's cumulative mean time spent through each day they visited."""
    user_visits = filter_dated_visits(visits).filter(col("user_id").isNotNull())
    running_window = Window.partitionBy("user_id").orderBy("visit_day")
    return aggregate_visits(user_visits, "user_id", "visit_day").select(
        "user_id",
        "visit_day",
        "visits",
        compute_mean_time_spent(running_window).alias("running_avg"),
    )


def compute_rolling_means(visits: DataFrame, days: int) -> DataFrame:
    """Compute user and site mean time spent over the trailing `days`, per user and visit day."""
    dated_visits = filter_dated_visits(visits)
    rolling_window = Window.orderBy(unix_date("visit_day")).rangeBetween(
        1 - days, Window.currentRow
    )
    # One row per calendar day is small enough for an unpartitioned window and a broadcast join.
    site_means = aggregate_visits(dated_visits, "visit_day").select(
        "visit_day", compute_mean_time_spent(rolling_window).alias("site_avg")
    )
    user_window = rolling_window.partitionBy("user_id")
    user_means = aggregate_visits(
        dated_visits.filter(col("user_id").isNotNull()), "user_id", "visit_day"
    ).select(
        "user_id",
        "visit_day",
        F.sum("visits").over(user_window).alias("week_visits"),
        compute_mean_time_spent(user_window).alias("user_avg"),
    )
    return user_means.join(broadcast(site_means), "visit_day").select(
        *user_means.columns, "site_avg"
    )
