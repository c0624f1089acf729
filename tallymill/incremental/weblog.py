"""Stored tables built from load balancer logs."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, unix_date

from tallymill.operators.summaries import sum_by
from tallymill.plans.weblog import entries, usage
from tallymill.sources.actions import cached
from tallymill.sources.output import add_reject_reason
from tallymill.sources.stored import DailyAppendTable, VersionedTable
from tallymill.streaming.job import IncrementalLoadJob


class RequestJob(IncrementalLoadJob):
    """Base job for access logs. Rejects lines that are not valid requests."""

    inputs = ("access_log",)

    def _checked(self, name: str, rows: DataFrame) -> DataFrame:
        return add_reject_reason(rows, entries.request_fault())


class StoredRequests(RequestJob):
    """Load log files into a typed request table partitioned by day. No file is loaded twice."""

    @cached_property
    def _requests(self) -> DailyAppendTable:
        return DailyAppendTable(
            self.spark, self.path("requests"), entries.REQUESTS_SCHEMA, "request_day"
        )

    def read(self) -> DataFrame:
        return self._requests.read()

    def _store(self, load_id: int, lines: DataFrame) -> None:
        self._requests.put(load_id, entries.requests(lines))


class StoredDailyShares(RequestJob):
    """Maintain each API endpoint's share of daily requests. A load rewrites only affected days."""

    @cached_property
    def _shares(self) -> VersionedTable:
        schema = "request_day date, endpoint string, method string, requests bigint, percentage double"
        return self._table(
            "daily_shares", schema, unix_date("request_day"), file_per_key=True
        )

    def read(self) -> DataFrame:
        # Non-API requests are stored with a null endpoint to preserve the daily totals.
        return self._shares.read().filter(col("endpoint").isNotNull())

    def _store(self, load_id: int, lines: DataFrame) -> None:
        grouped = entries.requests(lines).groupBy(
            "request_day", usage.extract_api_endpoint(col("url"))
        )
        with cached(grouped.agg(count("*").alias("requests"))) as deltas:
            self._shares.merge(load_id, deltas, _recompute_daily_shares)


def _recompute_daily_shares(rows: DataFrame) -> DataFrame:
    counts = sum_by(rows.drop("method", "percentage"), ["request_day", "endpoint"])
    return usage.add_method_and_percentage(counts, "requests", per=["request_day"])
