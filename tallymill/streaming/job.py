"""Base classes for starting, stopping and resuming streaming jobs."""

from abc import ABC, abstractmethod
from contextlib import ExitStack
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymill.operators.summaries import union_by_name
from tallymill.sources.actions import cached
from tallymill.sources.files import REASON_COLUMN
from tallymill.sources.output import RunOutput, accepted, get_rejected_rows
from tallymill.sources.stored import ROWS_PER_FILE, CombineFn, VersionedTable


class StreamJob(ABC):
    """A streaming job that writes its result, rejected rows and checkpoint under `store`.

    A new job on the same directory resumes from the checkpoint. The directory's contents must stay
    consistent with each other, so only move or delete it as a whole.
    """

    # Input table names in `start` argument order, and the subset that is static (non-streaming).
    inputs: ClassVar[tuple[str, ...]]
    complete_inputs: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the currently stored result."""

    @abstractmethod
    def _writer(self, *input_dfs: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer."""

    def start(self, *input_dfs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, triggering at interval `every` (e.g. "1 minute") or `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._writer(*input_dfs)
            .trigger(**trigger)
            .start(checkpointLocation=self.path("progress"))
        )

    def catch_up(self, *input_dfs: DataFrame) -> DataFrame:
        """Process all new input since the last run, stop the query, and return the result."""
        query = self.start(*input_dfs)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def path(self, name: str) -> str:
        """Return the path of `name` under the store directory."""
        return f"{self.store}/{name}"


class IncrementalLoadJob(StreamJob):
    """A job that applies each micro-batch to stored tables as a numbered incremental load.

    Invalid rows are quarantined. With `fail_on_rejects`, they then fail the load before any table
    is modified. A smaller `rows_per_file` makes lookups in the stored tables cheaper.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        fail_on_rejects: bool = False,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        super().__init__(spark, store)
        self.fail_on_rejects = fail_on_rejects
        self.rows_per_file = rows_per_file

    def apply(self, load_id: int, *input_dfs: DataFrame) -> None:
        """Apply a load idempotently, reading and validating its rows only once.

        Load IDs must increase, and a failed load must be retried before the next one. Structured
        Streaming guarantees both; an external scheduler may also call this directly.
        """
        stream_names = [
            name for name in self.inputs if name not in self.complete_inputs
        ]
        with ExitStack() as stack:
            validated_dfs = [
                stack.enter_context(cached(df))
                for df in map(self._checked, stream_names, input_dfs)
            ]
            rejects = {
                f"{name}/load={load_id}": self._rejected(df)
                for name, df in zip(stream_names, validated_dfs)
                if REASON_COLUMN in df.columns
            }
            output = RunOutput(self.spark, self.store, self.fail_on_rejects)
            output.produce(
                partial(self._store, load_id, *map(accepted, validated_dfs)), **rejects
            )

    def _checked(self, name: str, df: DataFrame) -> DataFrame:
        """Validate an input, setting `reason` on invalid rows. No-op by default."""
        return df

    def _rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows to quarantine from a validated DataFrame."""
        return get_rejected_rows(df)

    @abstractmethod
    def _store(self, load_id: int, *input_dfs: DataFrame) -> None:
        """Apply a load's valid rows to the stored tables.

        Write each table before the tables its changes are derived from. If the load is interrupted,
        a retry then computes the same changes for every table not yet written.
        """

    def _table(
        self,
        name: str,
        schema: str,
        key: Column | None = None,
        combine: CombineFn | None = None,
        file_per_key: bool = False,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark,
            self.path(name),
            schema,
            key,
            combine,
            file_per_key,
            self.rows_per_file,
        )

    def _writer(self, *input_dfs: DataFrame) -> DataStreamWriter:
        if len(input_dfs) == 1:
            return input_dfs[0].writeStream.foreachBatch(
                lambda df, load_id: self.apply(load_id, df)
            )
        # Union the inputs into one stream, one struct column each, so they share micro-batches.
        struct_dfs = (
            df.select(struct("*").alias(f"input_{n}")) for n, df in enumerate(input_dfs)
        )
        return union_by_name(*struct_dfs).writeStream.foreachBatch(
            self._apply_shared_batch
        )

    def _apply_shared_batch(self, df: DataFrame, load_id: int) -> None:
        with cached(df):
            input_dfs = (
                df.filter(isnotnull(name)).select(f"{name}.*") for name in df.columns
            )
            self.apply(load_id, *input_dfs)


class AggregateJob(StreamJob):
    """A streaming aggregation whose result is small enough to overwrite on every micro-batch."""

    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self._result = VersionedTable(spark, self.path("result"), self.schema)

    @abstractmethod
    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Define the aggregation that Spark maintains in its state store."""

    def _present(self, agg_df: DataFrame) -> DataFrame:
        """Derive the output from the running aggregate."""
        return agg_df

    def read(self) -> DataFrame:
        return self._result.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def write_batch(agg_df: DataFrame, batch_id: int) -> None:
            with cached(agg_df):
                # Force evaluation: Spark only commits state when the rows are consumed, even for a
                # replayed batch.
                agg_df.count()
                # Spark never coalesces state partitions, so each would write its own file.
                num_partitions = self.spark.sparkContext.defaultParallelism
                self._result.replace(
                    batch_id, self._present(agg_df).coalesce(num_partitions)
                )

        return (
            self._aggregate(stream_df)
            .writeStream.outputMode("complete")
            .foreachBatch(write_batch)
        )
