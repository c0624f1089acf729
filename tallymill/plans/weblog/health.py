"""Traffic, error and latency metrics per API method."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, percentile_approx

from tallymill.functions.times import HOUR, floor_time
from tallymill.operators.joins import add_group_aggregates
from tallymill.plans.weblog.entries import is_server_error
from tallymill.sources.folders import materialize

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def compute_hourly_health(requests: DataFrame) -> DataFrame:
    """Compute request count, traffic share, server errors and backend latency per hour and method."""
    hourly_metrics = materialize(
        requests.groupBy(
            floor_time(col("request_time"), HOUR).alias("hour_start"), "method"
        ).agg(
            count("*").alias("requests"),
            count_if(is_server_error()).alias("server_errors"),
            avg("backend_seconds").alias("mean_backend_seconds"),
            F.max("backend_seconds").alias("max_backend_seconds"),
        )
    )
    return add_group_aggregates(
        hourly_metrics, ["hour_start"], total=F.sum("requests")
    ).select(
        "hour_start",
        "method",
        "requests",
        (col("requests") / col("total")).alias("hour_share"),
        "server_errors",
        "mean_backend_seconds",
        "max_backend_seconds",
    )


def estimate_latency_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate median and tail backend latency per method using mergeable quantile sketches."""
    estimates = percentile_approx(
        "backend_seconds", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        requests.groupBy("method")
        .agg(
            count("backend_seconds").alias("timed_requests"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .filter(col("timed_requests") > 0)
    )
