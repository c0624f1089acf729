"""Output handling for a job run: results and quarantined input rows."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tallymill.sources.actions import run_concurrently
from tallymill.sources.files import REASON_COLUMN, write_table
from tallymill.sources.folders import create_scratch_folder

T = TypeVar("T")


class RejectedInputError(ValueError):
    """Raised when the input contains rejected rows and `fail_on_rejects` is set."""


def add_reject_reason(rows: DataFrame, reason: Column) -> DataFrame:
    """Set the reject `reason` column, preserving any existing non-null reason."""
    return rows.withColumn(
        REASON_COLUMN,
        coalesce(REASON_COLUMN, reason) if REASON_COLUMN in rows.columns else reason,
    )


def get_rejected_rows(rows: DataFrame, reason: Column | None = None) -> DataFrame:
    """Return the rows with a reject reason, after applying the optional `reason` expression."""
    return (rows if reason is None else add_reject_reason(rows, reason)).filter(
        col(REASON_COLUMN).isNotNull()
    )


def accepted(rows: DataFrame) -> DataFrame:
    """Return the rows with no reject reason, dropping the `reason` column."""
    return (
        rows.filter(col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)
        if REASON_COLUMN in rows.columns
        else rows
    )


class RunOutput:
    """A job run's output directory. Defaults to scratch space kept until the application exits."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        fail_on_rejects: bool = False,
    ):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark)
        self.fail_on_rejects = fail_on_rejects

    def path(self, name: str) -> str:
        """Return the path of the output called `name`."""
        return f"{self.folder}/{name}"

    def quarantine(self, rejected_df: DataFrame, input_name: str) -> DataFrame:
        """Overwrite `rejects/<input_name>` with the rejected rows and return them.

        With `fail_on_rejects`, any rejected row fails the run, after all of them have been written.
        """
        path = self.path(f"rejects/{input_name}")
        # Rejected rows are sparse, so rebalance to avoid writing a small file per input split.
        quarantined_df = write_table(rejected_df.hint("rebalance"), path)
        if self.fail_on_rejects and (sample_row := quarantined_df.first()):
            raise RejectedInputError(
                f"Rejected rows are in {path}, such as {sample_row.asDict()}"
            )
        return quarantined_df

    def produce(self, write_results: Callable[[], T], **rejects: DataFrame) -> T:
        """Quarantine the rejected rows of each named input and call `write_results`.

        Both run concurrently unless `fail_on_rejects` is set. In that case the quarantine runs
        first, so the job can fail before any result is written.
        """
        quarantine_actions = [
            partial(self.quarantine, rows, name) for name, rows in rejects.items()
        ]
        if not self.fail_on_rejects:
            return run_concurrently(self.spark, write_results, *quarantine_actions)[0]
        run_concurrently(self.spark, *quarantine_actions)
        return write_results()
