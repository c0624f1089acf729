"""Weekly retention, with users assigned to cohorts by the week of their first visit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_diff,
    date_sub,
    explode,
    weekday,
    zeroifnull,
)

from tallymill.plans.audience.visits import filter_dated_visits
from tallymill.sources.folders import materialize


def compute_weekly_cohorts(visits: DataFrame) -> DataFrame:
    """Compute active users, retention and cumulative minutes per user by cohort and week.

    Each cohort has a row for its first week and every later week in which the site had a visit.
    Weeks start on Monday, and only visits with a valid date and a user count. Visits are aggregated
    per user and week first, so every window partition and array is bounded by the number of weeks.
    """
    week_start = date_sub("visit_day", weekday("visit_day")).alias("week")
    cohort_activity = materialize(
        filter_dated_visits(visits.dropna(subset="user_id"))
        .groupBy("user_id", week_start)
        .agg(F.sum("time_spent").alias("minutes"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("active_users"), F.sum("minutes").alias("minutes"))
    )
    cohort_spine = (
        cohort_activity.filter(col("week") == col("cohort_week"))
        .select("cohort_week", col("active_users").alias("cohort_users"))
        .withColumn("weeks", cohort_activity.agg(collect_set("week")).scalar())
        .withColumn("week", explode("weeks"))
        .filter(col("week") >= col("cohort_week"))
    )
    active_users = zeroifnull("active_users")
    cohort_size = col("cohort_users")
    cumulative_minutes = F.sum(zeroifnull("minutes")).over(
        Window.partitionBy("cohort_week").orderBy("week")
    )
    return cohort_spine.join(cohort_activity, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        cohort_size,
        active_users.alias("active_users"),
        (active_users / cohort_size).alias("retention"),
        (cumulative_minutes / cohort_size).alias("minutes_per_user"),
    )
