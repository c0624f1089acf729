"""Predict visit duration for each user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    expm1,
    greatest,
    lit,
    log1p,
    weekday,
    zeroifnull,
)

from tallymill.operators.joins import add_group_aggregates
from tallymill.plans.audience.visits import filter_dated_visits
from tallymill.sources.folders import materialize

# Pseudo-count, in days, that shrinks each user's bias toward zero.
_USER_SHRINKAGE = 0.5


def predict_time_spent(visits: DataFrame, held_out_days: int) -> DataFrame:
    """Return the `actual` and `predicted` mean visit duration per user and held-out day.

    The model is trained on all but the last `held_out_days` and multiplies a baseline duration by a
    weekday factor and a user factor. Fitting on the log scale targets the median, which limits the
    effect of outliers such as a browser left open all day. Each user has at most one example per
    day, so there are no hot keys.
    """
    daily_means = materialize(
        filter_dated_visits(visits)
        .dropna(subset=["user_id", "time_spent"])
        .groupBy("user_id", "visit_day")
        .agg(avg("time_spent").alias("actual"))
    ).withColumn("weekday", weekday("visit_day"))
    examples = add_group_aggregates(daily_means, [], last_day=F.max("visit_day"))
    is_held_out = datediff("last_day", "visit_day") < held_out_days
    training = examples.filter(~is_held_out).withColumn(
        "level", log1p(greatest("actual", lit(0.0)))
    )

    # At most eight rows: one per weekday, plus the rollup's null row used for unseen weekdays.
    baselines = materialize(training.rollup("weekday").agg(avg("level").alias("usual")))
    global_baseline = baselines.filter(col("weekday").isNull()).select("usual").scalar()
    bias = F.sum(col("level") - col("usual")) / (count("*") + _USER_SHRINKAGE)
    user_biases = (
        training.join(broadcast(baselines), "weekday")
        .groupBy("user_id")
        .agg(bias.alias("habit"))
    )
    log_prediction = coalesce("usual", global_baseline, lit(0.0)) + zeroifnull("habit")
    return (
        examples.filter(is_held_out)
        .join(broadcast(baselines), "weekday", "left")
        .join(user_biases, "user_id", "left")
        .select(
            "user_id", "visit_day", "actual", expm1(log_prediction).alias("predicted")
        )
    )
