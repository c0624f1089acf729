"""Entry points for the weblog jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, when

from tallymill.plans.weblog import clients, entries, health, usage
from tallymill.sources.files import read_lines
from tallymill.sources.folders import materialize
from tallymill.sources.output import RunOutput, get_rejected_rows
from tallymill.sources.tables import read_table


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the access log and parse it into typed requests."""
    return entries.requests(read_table(spark, data_dir, "access_log"))


def api_method_share(
    spark: SparkSession,
    log_path: str,
    output_dir: str | None = None,
    fail_on_rejects: bool = False,
    url_field: int = entries.URL_FIELD,
) -> DataFrame:
    """Compute each API method's count and percentage of all logged requests, highest first."""
    lines = read_lines(spark, log_path)
    rejected_lines = get_rejected_rows(
        lines, when(~entries.has_url(url_field), "short")
    )
    materialize_counts = partial(materialize, usage.count_by_endpoint(lines, url_field))
    counts = RunOutput(spark, output_dir, fail_on_rejects).produce(
        materialize_counts, access_log=rejected_lines
    )
    return (
        usage.endpoint_shares(counts)
        .orderBy(desc("count"), "endpoint")
        .drop("endpoint")
    )


def query_parameter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and distinct values per method and query parameter."""
    return usage.aggregate_parameter_usage(read_requests(spark, data_dir))


def method_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request count, traffic share, server errors and backend latency per hour and method."""
    return health.compute_hourly_health(read_requests(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail backend latency per method."""
    return health.estimate_latency_quantiles(read_requests(spark, data_dir))


def client_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = clients.SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each client's requests by inactivity gap."""
    return clients.client_sessions(read_requests(spark, data_dir), gap_seconds)


def approx_clients_per_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients per day and method."""
    return clients.estimate_clients_per_method(read_requests(spark, data_dir))


def approx_heavy_clients(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find clients that send at least `share` of all requests, using approximate counts."""
    return clients.find_heavy_hitter_clients(read_requests(spark, data_dir), share)


def method_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score methods by PageRank over the transitions between consecutive client calls."""
    return clients.compute_method_pagerank(read_requests(spark, data_dir), iterations)
