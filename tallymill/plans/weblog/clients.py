"""API client analytics: distinct counts, heavy hitters, sessions and method transitions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
)

from tallymill.functions.measures import build_hll_sketch
from tallymill.functions.times import MINUTE, is_within_seconds
from tallymill.operators.graphs import page_rank
from tallymill.operators.ordered import add_previous_row_keys
from tallymill.operators.sessions import sessionize
from tallymill.sources.folders import materialize

# Maximum inactivity gap within a client session.
SESSION_GAP_SECONDS = 30 * MINUTE


def client_sessions(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize requests by client, counting requests and distinct methods per session."""
    sessions = sessionize(requests, "client", "request_time", "method", gap_seconds)
    return sessions.withColumnsRenamed({"events": "requests", "kinds": "methods"})


def estimate_clients_per_method(requests: DataFrame) -> DataFrame:
    """Return the request count and approximate distinct client count per day and method."""
    return requests.groupBy("request_day", "method").agg(
        count("*").alias("requests"),
        hll_sketch_estimate(build_hll_sketch("client")).alias("clients"),
    )


def find_heavy_hitter_clients(requests: DataFrame, min_share: float) -> DataFrame:
    """Find clients that send at least `min_share` of all requests, in one pass with bounded memory.

    Each task builds a frequent-items sketch, and only the sketches are shuffled. The count error is
    less than `min_share / 10` of all requests, so clients just below the threshold may be included.
    """
    error_margin = min_share / 10
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(4 / error_margin)
    top_clients = expr(f"approx_top_k(client, {top_k}, {max_items_tracked})")
    return (
        requests.agg(top_clients.alias("top"), count("*").alias("total_requests"))
        .select(inline("top").alias("client", "requests"), "total_requests")
        .filter(col("requests") >= (min_share - error_margin) * col("total_requests"))
    )


def count_method_transitions(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count consecutive client calls from method `source` to method `target`, as `weight`.

    Timestamp ties are ordered by method. The first call of a session has a null source.
    """
    sort_keys = ["client", "request_time", "method"]
    calls = add_previous_row_keys(
        requests.groupBy(*sort_keys).agg(count("*").alias("copies")), sort_keys
    )
    previous = col("previous")
    method = col("method")
    is_same_session = (previous["client"] == col("client")) & is_within_seconds(
        previous["request_time"], col("request_time"), gap_seconds
    )
    incoming_edge = struct(
        when(is_same_session, previous["method"]).alias("source"),
        lit(1).alias("weight"),
    )
    self_loop = struct(method.alias("source"), (col("copies") - 1).alias("weight"))
    return (
        calls.select(method.alias("target"), inline(array(incoming_edge, self_loop)))
        .filter(col("weight") > 0)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def compute_method_pagerank(requests: DataFrame, iterations: int) -> DataFrame:
    """Compute each method's PageRank `score` in the method transition graph."""
    transitions = materialize(count_method_transitions(requests))
    nodes = transitions.select(col("target").alias("node")).distinct()
    edges = transitions.filter(col("source").isNotNull())
    return page_rank(nodes, edges, iterations).withColumnRenamed("node", "method")
