"""Detect hourly traffic anomalies per API method and site-wide.

Each score is a z-score against a baseline. The standard deviation combines sampling noise, which
dominates for low-traffic methods, with a tolerance for normal drift. Without that tolerance, any
change on a high-traffic method would look significant.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    greatest,
    lead,
    lit,
    log,
    median,
    percentile,
    sequence,
    sqrt,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    var_pop,
    weekday,
    when,
    zeroifnull,
)

from tallymill.functions.times import DAY, HOUR, floor_time, utc_day, utc_hour
from tallymill.operators.joins import skew_join, add_group_aggregates
from tallymill.operators.summaries import union_by_name
from tallymill.plans.weblog.entries import is_server_error
from tallymill.sources.folders import materialize

# Drift tolerances: relative for volume and latency, on the arcsine scale for the error rate.
_VOLUME_DRIFT = 0.2
_LATENCY_DRIFT = 0.15
_ERROR_DRIFT = 0.05
# Priors for methods with little history, and their weight as a pseudo-count of requests.
_PRIOR_ERROR_RATE = 0.01
_PRIOR_LOG_VARIANCE = 0.5
_PRIOR_REQUESTS = 20
# Hours with an error score above this are excluded from the baseline error rate.
_OUTAGE_SCORE = 3
_MIN_LATENCY_SECONDS = 1e-6
_SATURDAY = 5


def score_hours(
    requests: DataFrame, threshold: float, max_gap_days: int = 7
) -> DataFrame:
    """Return observed metrics, baselines and an `incident` flag for each hour and method.

    Rows with `scope` "site" have a null method and cover all traffic; they detect outages spread
    too thinly to show in any single method. `symptoms` lists the scores that exceed `threshold`.

    Hours with no requests are also scored. Only gaps longer than `max_gap_days` are treated as
    missing log data, so that one outlier timestamp cannot add years of empty hours.
    """
    hourly = materialize(_aggregate_hourly(requests))
    volumes = _with_volume_score(_with_baseline_volume(hourly, max_gap_days))
    metrics = skew_join(
        volumes, _compute_service_baselines(hourly), ["method"], nulls_match=True
    )
    volume = col("volume_score")
    errors = col("error_score")
    latency = col("latency_score")
    scores = {"surge": volume, "slump": -volume, "errors": errors, "slow": latency}
    symptoms = concat_ws(
        ",", *(when(score > threshold, name) for name, score in scores.items())
    )
    return metrics.select(
        "hour_start",
        when(col("method").isNull(), "site").otherwise("method").alias("scope"),
        "method",
        "requests",
        "usual_requests",
        try_divide("errors", "requests").alias("error_rate"),
        "usual_error_rate",
        exp("log_seconds").alias("backend_seconds"),
        exp("usual_log_seconds").alias("usual_backend_seconds"),
        "volume_score",
        _error_score().alias("error_score"),
        _latency_score().alias("latency_score"),
    ).withColumns({"symptoms": symptoms, "incident": symptoms != ""})


def _aggregate_hourly(requests: DataFrame) -> DataFrame:
    log_seconds = log(col("backend_seconds") + _MIN_LATENCY_SECONDS)
    return (
        requests.withColumn("method", explode(array("method", lit(None))))
        .groupBy(floor_time(col("request_time"), HOUR).alias("hour_start"), "method")
        .agg(
            F.count("*").alias("requests"),
            count_if(is_server_error()).alias("errors"),
            F.count("backend_seconds").alias("timed"),
            avg(log_seconds).alias("log_seconds"),
            var_pop(log_seconds).alias("log_variance"),
        )
    )


def _seasonal_slot() -> Column:
    """Return the seasonality bucket: the hour of day, split by weekday versus weekend."""
    hour = col("hour_start")
    return utc_hour(hour) + when(weekday(utc_day(hour)) >= _SATURDAY, 24).otherwise(0)


def _build_hourly_calendar(hourly: DataFrame, max_gap_days: int) -> DataFrame:
    """Build a row per hour the log covers, with the latest active hour up to it as `last_busy`."""
    last_active_hour = unix_seconds("hour_start").alias("last_busy")
    # There is one row per hour with traffic, which is small enough for an unpartitioned window.
    next_active_hour = lead("last_busy").over(Window.orderBy("last_busy"))
    is_short_gap = next_active_hour - col("last_busy") <= max_gap_days * DAY + HOUR
    return (
        hourly.filter(col("method").isNull())
        .select(last_active_hour)
        .withColumn(
            "until",
            when(is_short_gap, next_active_hour - HOUR).otherwise(col("last_busy")),
        )
        .withColumn("start", explode(sequence("last_busy", "until", lit(HOUR))))
        .select(timestamp_seconds("start").alias("hour_start"), "last_busy")
        .withColumn("slot", _seasonal_slot())
    )


def _with_baseline_volume(hourly: DataFrame, max_gap_days: int) -> DataFrame:
    """Add `usual_requests` and zero-fill missing hours in which a method is usually active."""
    calendar = materialize(_build_hourly_calendar(hourly, max_gap_days))
    with_slots = hourly.withColumn("slot", _seasonal_slot())
    is_mostly_active = 2 * col("busy_hours") > col("count")
    baseline = when(is_mostly_active, col("median")).otherwise(
        col("total") / col("count")
    )
    slot_baselines = (
        with_slots.groupBy("method", "slot")
        .agg(
            F.count("*").alias("busy_hours"),
            F.sum("requests").alias("total"),
            median("requests").alias("median"),
        )
        .join(calendar.groupBy("slot").count(), "slot")
        .select(
            "method",
            "slot",
            baseline.alias("usual_requests"),
            is_mostly_active.alias("mostly_busy"),
        )
    )
    expected_hours = (
        slot_baselines.filter("mostly_busy")
        .join(calendar, "slot")
        .select("method", *calendar.columns)
    )
    missing_hours = skew_join(
        expected_hours, hourly, ["hour_start", "method"], "left_anti", nulls_match=True
    )
    all_hours = union_by_name(with_slots, missing_hours.withColumn("requests", lit(0)))
    return skew_join(all_hours, slot_baselines, ["method", "slot"], nulls_match=True)


def _compute_service_baselines(hourly: DataFrame) -> DataFrame:
    def smooth_mean(total: Column, weight: Column, prior: float) -> Column:
        return (zeroifnull(total) + _PRIOR_REQUESTS * prior) / (
            weight + _PRIOR_REQUESTS
        )

    sum_of_squares = F.sum(col("timed") * col("log_variance"))
    degrees_of_freedom = F.sum(greatest(col("timed") - 1, lit(0)))
    error_rate = smooth_mean(F.sum("errors"), F.sum("requests"), _PRIOR_ERROR_RATE)
    is_healthy = (_error_score() <= _OUTAGE_SCORE).cast("int")
    outages_masked = add_group_aggregates(
        hourly, ["method"], usual_error_rate=error_rate
    ).withColumns(
        {column: col(column) * is_healthy for column in ("errors", "requests")}
    )
    return outages_masked.groupBy("method").agg(
        error_rate.alias("usual_error_rate"),
        median("log_seconds").alias("usual_log_seconds"),
        smooth_mean(sum_of_squares, degrees_of_freedom, _PRIOR_LOG_VARIANCE).alias(
            "usual_log_variance"
        ),
    )


def _with_volume_score(hourly: DataFrame) -> DataFrame:
    """Add `volume_score`, the z-score of the request count against its baseline.

    Traffic is bursty, so each method's dispersion is estimated from the hours with site traffic.
    Consecutive hours with no site traffic are scored together: one empty hour at night is not
    significant on its own, but may be part of a day-long outage.
    """

    def anscombe(count: Column) -> Column:
        # The Anscombe transform stabilizes the variance of a Poisson count at about 1.
        return 2 * sqrt(count + 3 / 8)

    observed = col("requests")
    hour_start = unix_seconds("hour_start")
    is_gap = coalesce(hour_start > col("last_busy"), lit(False))
    period_start = when(is_gap, col("last_busy") + HOUR).otherwise(hour_start)
    expected = F.sum("usual_requests").over(Window.partitionBy("method", period_start))
    deviation = when(
        ~is_gap, F.abs(anscombe(observed) - anscombe(col("usual_requests")))
    )
    dispersion = percentile(deviation, 0.9) / NormalDist().inv_cdf(0.95)
    with_dispersion = add_group_aggregates(
        materialize(hourly.withColumn("due", expected)), ["method"], scatter=dispersion
    )
    variance = greatest(col("scatter") ** 2, lit(1.0)) + _VOLUME_DRIFT**2 * col("due")
    return with_dispersion.withColumn(
        "volume_score", (anscombe(observed) - anscombe(col("due"))) / sqrt(variance)
    )


def _error_score() -> Column:
    # The arcsine transform stabilizes the variance of a rate over n requests at about 1 / n.
    rates = try_divide("errors", "requests"), col("usual_error_rate")
    observed, baseline = (2 * asin(sqrt(rate)) for rate in rates)
    return (observed - baseline) / sqrt(
        try_divide(lit(1), "requests") + _ERROR_DRIFT**2
    )


def _latency_score() -> Column:
    variance = try_divide("usual_log_variance", "timed") + _LATENCY_DRIFT**2
    return (col("log_seconds") - col("usual_log_seconds")) / sqrt(variance)
