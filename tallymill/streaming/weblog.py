"""Streaming jobs over load balancer access logs."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    sha2,
    unhex,
    unix_date,
    unix_seconds,
)

from tallymill.functions.measures import sum_or_zero
from tallymill.functions.times import MINUTE, floor_time, utc_day
from tallymill.incremental.weblog import RequestJob
from tallymill.operators.summaries import sum_by
from tallymill.plans.weblog import entries, usage
from tallymill.sources.actions import cached
from tallymill.sources.stored import VersionedTable
from tallymill.streaming.job import AggregateJob

WINDOW_SECONDS = 5 * MINUTE


class LiveMethodShares(AggregateJob):
    """Maintain each API endpoint's request count and percentage of all requests.

    Each micro-batch changes the total and thus every percentage, so the full result is overwritten.
    """

    inputs = ("access_log",)
    schema = "endpoint string, method string, count bigint, percentage double"

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        return usage.count_by_endpoint(stream_df)

    def _present(self, agg_df: DataFrame) -> DataFrame:
        return usage.endpoint_shares(agg_df)


class LiveTrafficWindows(RequestJob):
    """Aggregate deduplicated requests, server errors and bytes per balancer and 5-minute window.

    Late or duplicate lines can arrive at any time, so no watermark could safely evict state. Hashes
    of processed lines are therefore stored in a table rather than in executor state. Duplicates
    share a timestamp, so each micro-batch is deduplicated only against the windows it touches.
    """

    @cached_property
    def _seen(self) -> VersionedTable:
        return self._table(
            "seen",
            "digest binary, window_start timestamp",
            unix_seconds("window_start"),
        )

    @cached_property
    def _windows(self) -> VersionedTable:
        schema = (
            "window_start timestamp, balancer string, "
            "requests bigint, server_errors bigint, sent_bytes bigint"
        )
        day = unix_date(utc_day(col("window_start")))
        return self._table("windows", schema, day, file_per_key=True)

    def read(self) -> DataFrame:
        return self._windows.read()

    def _store(self, load_id: int, lines: DataFrame) -> None:
        hashed_lines = lines.withColumn("digest", unhex(sha2("line", 256)))
        requests = entries.requests(hashed_lines).select(
            "digest",
            floor_time(col("request_time"), WINDOW_SECONDS).alias("window_start"),
            "balancer",
            entries.is_server_error().alias("failed"),
            "sent_bytes",
        )
        group_keys = ["window_start", "balancer"]
        with cached(requests.distinct()) as batch_df:
            duplicates = self._seen.read(near=batch_df).join(
                batch_df, "digest", "left_semi"
            )
            with cached(
                batch_df.join(duplicates, "digest", "left_anti")
            ) as new_requests:
                deltas = new_requests.groupBy(*group_keys).agg(
                    count("*").alias("requests"),
                    count_if("failed").alias("server_errors"),
                    sum_or_zero("sent_bytes").alias("sent_bytes"),
                )
                self._windows.merge(load_id, deltas, lambda df: sum_by(df, group_keys))
                self._seen.append(load_id, new_requests)
