"""Incrementally maintained table of the cumulative average time spent on the site."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import when

from tallymill.operators.summaries import sum_by
from tallymill.plans.audience.visits import (
    VISIT_SUMS_SCHEMA,
    filter_dated_visits,
    compute_mean_time_spent,
    visit_day,
    aggregate_visits,
)
from tallymill.sources.output import add_reject_reason
from tallymill.sources.stored import VersionedTable
from tallymill.streaming.job import IncrementalLoadJob


class StoredRunningAverage(IncrementalLoadJob):
    """Maintain the cumulative average time on site by day, backfilling for late-arriving visits.

    Sums are stored per day, so all later days can be recomputed without rereading old visits.
    """

    inputs = ("site_visits",)

    @cached_property
    def _days(self) -> VersionedTable:
        return self._table(
            "days", f"visit_day date, {VISIT_SUMS_SCHEMA}, running_avg double"
        )

    def read(self) -> DataFrame:
        return self._days.read().select("visit_day", "visits", "running_avg")

    def _checked(self, name: str, rows: DataFrame) -> DataFrame:
        return add_reject_reason(rows, when(visit_day().isNull(), "no_date"))

    def _store(self, load_id: int, visits_df: DataFrame) -> None:
        self._days.merge(
            load_id,
            aggregate_visits(filter_dated_visits(visits_df), "visit_day"),
            _recompute_running_average,
        )


def _recompute_running_average(rows: DataFrame) -> DataFrame:
    # With one row per calendar day, the data is small enough for an unpartitioned window.
    daily_totals_df = sum_by(rows.drop("running_avg"), ["visit_day"])
    return daily_totals_df.withColumn(
        "running_avg", compute_mean_time_spent(Window.orderBy("visit_day"))
    )
