"""Incrementally maintained table of current ratings."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.plans.ratings.lines import (
    RATINGS_SCHEMA,
    latest_ratings,
    rating_fault,
    ratings,
)
from tallymill.sources.output import add_reject_reason
from tallymill.sources.stored import VersionedTable
from tallymill.streaming.job import IncrementalLoadJob


class StoredRatings(IncrementalLoadJob):
    """Merge rating files into a table of the latest rating per user and movie.

    A late-arriving older rating never overwrites a newer one. Any user may rate at any time, so
    loads are appended without a lookup; superseded ratings are dropped on read and in compaction.
    """

    inputs = ("rating_lines",)

    @cached_property
    def _ratings(self) -> VersionedTable:
        return self._table("ratings", RATINGS_SCHEMA, col("user_id"), latest_ratings)

    def read(self) -> DataFrame:
        return self._ratings.read()

    def _checked(self, name: str, rows: DataFrame) -> DataFrame:
        return add_reject_reason(rows, rating_fault())

    def _store(self, load_id: int, lines: DataFrame) -> None:
        self._ratings.append(load_id, ratings(lines))
