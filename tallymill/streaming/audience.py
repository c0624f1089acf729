"""Streaming aggregations over site visits."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tallymill.plans.audience.visits import (
    VISIT_SUMS_SCHEMA,
    visit_day,
    build_visit_aggregates,
)
from tallymill.sources.stored import VersionedTable
from tallymill.streaming.job import IncrementalLoadJob


class LiveUserTimeSpent(IncrementalLoadJob):
    """Maintain each user's visit count, average time spent, and first and last visit dates.

    Inactive users must be retained, so aggregates are kept in a table rather than executor state.
    Each micro-batch appends per-user partial aggregates, which are merged on read and compaction.
    """

    inputs = ("site_visits",)

    @cached_property
    def _users(self) -> VersionedTable:
        schema = f"user_id bigint, {VISIT_SUMS_SCHEMA}, first_day date, last_day date"
        return self._table("users", schema, col("user_id"), _merge_user_aggregates)

    def read(self) -> DataFrame:
        avg_time_spent = try_divide("minutes", "timed_visits").alias("avg_time_spent")
        return self._users.read().select(
            "user_id", "visits", avg_time_spent, "first_day", "last_day"
        )

    def _store(self, load_id: int, visits: DataFrame) -> None:
        day_bounds = F.min(visit_day()).alias("first_day"), F.max(visit_day()).alias(
            "last_day"
        )
        identified_visits = visits.filter(col("user_id").isNotNull())
        self._users.append(
            load_id,
            identified_visits.groupBy("user_id").agg(
                *build_visit_aggregates(), *day_bounds
            ),
        )


def _merge_user_aggregates(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        *(
            F.sum(col_name).alias(col_name)
            for col_name in ("visits", "timed_visits", "minutes")
        ),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
