"""Streaming jobs over rating lines."""

from pyspark.sql import DataFrame

from tallymill.plans.ratings.lines import star_counts
from tallymill.streaming.job import AggregateJob


class LiveRatingHistogram(AggregateJob):
    """Maintain a running count of lines per rating."""

    inputs = ("rating_lines",)
    schema = "rating string, count bigint"

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        return star_counts(stream_df)
