"""Crash-safe Parquet tables maintained by incremental loads.

Each table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    lit,
    spark_partition_id,
    substring_index,
    url_decode,
)
from pyspark.sql.types import StructType

from tallymill.sources.folders import (
    discard,
    exists,
    list_matching_names,
    create_folder,
    publish,
    text_of,
)

ROWS_PER_FILE = 2_000_000
# Number of runs at one level that are compacted into a single run at the next level.
_FAN_IN = 8

CombineFn = Callable[[DataFrame], DataFrame]


class _DataFile(NamedTuple):
    """A data file in a `run` directory, with its min/max key statistics."""

    run: str
    level: int
    name: str
    low: int | str | None
    high: int | str | None
    has_null: bool


class _Snapshot(NamedTuple):
    """A table version: its data files and the (first, last) ranges of committed load IDs."""

    number: int
    files: list[_DataFile]
    loads: list[list[int]]


class VersionedTable:
    """A table that commits each numbered load atomically and exactly once.

    A load writes a new directory (a run) and then commits a snapshot listing the table's current
    files. Until then `read` returns the previous snapshot. Each run is sorted by `key`, a numeric
    or string expression, so selective lookups can skip most files. `file_per_key` limits each file
    to one key, which suits date keys. `combine` merges rows that share a key across multiple
    loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Column | None = None,
        combine: CombineFn | None = None,
        file_per_key: bool = False,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self._key = key
        self._combine = combine or (lambda df: df)
        self._file_per_key = file_per_key
        self._rows_per_file = rows_per_file

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table. With `near`, files are pruned and only its keys have complete results."""
        files = self._version().files
        if near is not None and len(files) > 1:
            files = self._holding(files, near)
        df = self._scan(files)
        return self._combine(df).to(self.schema) if len(_get_runs(files)) > 1 else df

    def has_applied(self, load_id: int) -> bool:
        """Check whether the load has already been committed."""
        return any(first <= load_id <= last for first, last in self._version().loads)

    def append(self, load_id: int, df: DataFrame) -> None:
        """Append rows without matching them against existing data.

        Keyed tables use tiered compaction: when a level fills up, its runs are merged into the new
        run. This keeps both the number of runs and write amplification low.
        """
        files, level = self._version().files if self._key is not None else [], 0
        while (
            len(_get_runs(file for file in files if file.level == level)) >= _FAN_IN - 1
        ):
            level += 1
        files_to_compact = [file for file in files if file.level < level]
        combined_df = self._combine(
            self._scan(files_to_compact).union(df.to(self.schema))
        )
        self._write(load_id, combined_df, files_to_compact, level)

    def merge(self, load_id: int, changes: DataFrame, merge_fn: CombineFn) -> None:
        """Rewrite the affected files by applying `merge_fn` to the union of their rows and `changes`.

        `changes` is read twice, and may omit columns that only `merge_fn` computes.
        """
        affected_files = self._holding(self._version().files, changes)
        self._write(
            load_id,
            merge_fn(self._scan(affected_files).unionByName(changes, True)),
            affected_files,
        )

    def replace(self, load_id: int, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._write(load_id, df, self._version().files)

    def unused_folders(self) -> list[str]:
        """List directories of replaced runs and failed writes, which may be deleted between loads.

        An application automatically deletes only the replaced runs that it wrote itself.
        """
        active_runs = _get_runs(self._version().files)
        runs = list_matching_names(self.spark, f"{self.folder}/load-*")
        return [f"{self.folder}/{run}" for run in runs if run not in active_runs]

    def _version_path(self, number: int) -> str:
        return f"{self.folder}/_versions/{number}.json"

    def _version(self, back: int = 0) -> _Snapshot:
        """Load the latest snapshot, or the one `back` versions earlier.

        The latest version is found by exponential search, which avoids listing the directory.
        """

        def is_missing(number: int) -> bool:
            return not exists(self.spark, self._version_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        number = bisect_left(range(1, upper_bound), True, key=is_missing) - back
        if number <= 0:
            return _Snapshot(0, [], [])
        files, load_ranges = json.loads(text_of(self.spark, self._version_path(number)))
        return _Snapshot(number, [_DataFile(*file) for file in files], load_ranges)

    def _scan(self, files: Sequence[_DataFile]) -> DataFrame:
        paths = [f"{self.folder}/{file.run}/{file.name}" for file in files]
        return _scan(self.spark, paths, self.schema)

    def _holding(
        self, files: list[_DataFile], near: DataFrame | None
    ) -> list[_DataFile]:
        """Return the files whose key range covers a key in `near`, collecting only file indexes."""
        if self._key is None or not files:
            return files
        key_ranges = [(file.low, file.high, file.has_null) for file in files]

        def find_matching_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch[0].unique().drop_null().sort().to_pylist()
                file_indexes = []
                for index, (low, high, has_null) in enumerate(key_ranges):
                    has_key = low is not None and bisect_left(keys, low) < bisect_right(
                        keys, high
                    )
                    if has_key or (has_null and batch[0].null_count):
                        file_indexes.append(index)
                yield pa.record_batch({"number": pa.array(file_indexes, pa.int32())})

        file_indexes_df = (
            near.select(self._key)
            .mapInArrow(find_matching_files, "number int")
            .distinct()
        )
        return [files[index] for (index,) in file_indexes_df.collect()]

    def _write(
        self,
        load_id: int,
        df: DataFrame,
        replaced_files: list[_DataFile],
        level: int = 0,
    ) -> None:
        if self.has_applied(load_id):
            return
        (number, files, load_ranges), previous_snapshot = (
            self._version(),
            self._version(back=1),
        )
        run = f"load-{load_id}-{uuid.uuid4().hex}"
        new_files = [
            _DataFile(run, level, *file)
            for file in self._write_run(df.to(self.schema), run)
        ]
        range_start = (
            load_ranges.pop()[0]
            if load_ranges and load_ranges[-1][1] == load_id - 1
            else load_id
        )
        manifest = [*(set(files) - set(replaced_files)), *new_files], [
            *load_ranges,
            [range_start, load_id],
        ]
        publish(self.spark, self._version_path(number + 1), json.dumps(manifest))
        # Retain the files of the snapshot just superseded, as readers may still be using it.
        for expired_run in _get_runs(previous_snapshot.files) - _get_runs(files):
            discard(self.spark, f"{self.folder}/{expired_run}")

    def _write_run(self, df: DataFrame, run: str) -> list[tuple]:
        """Write `df` as a new run and return each file's name and key statistics."""
        folder = create_folder(self.spark, f"{self.folder}/{run}")
        key = self._key
        if key is None:
            df.write.parquet(folder, "append")
            file_names = list_matching_names(self.spark, f"{folder}/part-*")
            return [(file_name, None, None, True) for file_name in file_names]
        keyed_df = df.withColumn("_key", key)
        if self._file_per_key:
            writer = keyed_df.hint("rebalance", "_key").write.partitionBy("_key")
        else:
            # Salt with the source partition ID to spread hot keys across partitions.
            range_cols = ["_key", "_task"]
            partitioned_df = keyed_df.withColumn(
                "_task", spark_partition_id()
            ).repartitionByRange(*range_cols)
            writer = partitioned_df.sortWithinPartitions("_key").drop(*range_cols).write
        writer.option("maxRecordsPerFile", self._rows_per_file).parquet(
            folder, "append"
        )
        file_name = substring_index(
            "_metadata.file_path", "/", -2 if self._file_per_key else -1
        )
        grouped_by_file = (
            self.spark.read.schema(self.schema)
            .parquet(folder)
            .groupBy(url_decode(file_name))
        )
        return grouped_by_file.agg(
            F.min(key), F.max(key), bool_or(key.isNull())
        ).collect()


@dataclass(frozen=True)
class DailyAppendTable:
    """A plain, append-only Parquet table partitioned by day and load ID.

    Any Parquet reader can query it, and retrying a load overwrites only that load's partitions.
    """

    spark: SparkSession
    folder: str
    schema: str
    day: str

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        paths = [self.folder] if exists(self.spark, self.folder) else []
        return _scan(self.spark, paths, StructType.fromDDL(self.schema))

    def put(self, load_id: int, df: DataFrame) -> None:
        """Write a load's rows using dynamic partition overwrite."""
        load_df = df.to(StructType.fromDDL(self.schema)).withColumn(
            "load", lit(load_id)
        )
        writer = load_df.hint("rebalance", self.day).write.partitionBy(self.day, "load")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, "overwrite"
        )


def _get_runs(files: Iterable[_DataFile]) -> set[str]:
    return {file.run for file in files}


def _scan(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    if not paths:
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(0).select(*null_columns).limit(0)
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)
