"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.operators.rows import repartition_for_fanout

CHUNK_BYTES = 1 << 20

# Takes a record batch and yields output chunks, each as a sequence of columns.
BatchTransform = Callable[[pa.RecordBatch], Iterable[Sequence]]


class _PickleByValue:
    """Wrapper that serializes with cloudpickle and unpickles as the wrapped value.

    Broadcasts use plain pickle, which would serialize a class by name only.
    """

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_text_batches(
    rows: DataFrame,
    step: BatchTransform,
    schema: str,
    column: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `step` to chunks with about `size` bytes of `column`. Texts are never split."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
            for start, stop in split_by_weight(lengths + 1, size):
                for columns in step(batch.slice(start, stop - start)):
                    yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    step: BatchTransform,
    schema: str,
) -> DataFrame:
    """Apply `step` to sorted batches of complete groups. The caller must bound the group size.

    Unlike `applyInArrow`, this passes many groups per call, which suits millions of small groups.
    `key` must be a non-null integer column.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = find_run_boundaries(batch[key].to_numpy())[-2]
            pending = [batch.slice(last_group_start)]
            if last_group_start:
                yield batch.slice(0, last_group_start)
        yield from pending

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches):
            for columns in step(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return (
        repartition_for_fanout(rows, key)
        .sortWithinPartitions(key, *order_by)
        .mapInArrow(process_partition, schema)
    )


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Return consecutive (start, stop) ranges, each weighing at most `limit` plus its last item."""
    offsets = np.cumsum(weights, dtype=np.int64) - weights
    return pairwise(find_run_boundaries(offsets // limit).tolist())


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for every (start, count) pair."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def iter_pairs_within_groups(
    keys: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (later, earlier) index pairs within runs of equal keys, about `batch_size` at a time."""
    bounds = find_run_boundaries(keys)
    group_starts = np.repeat(bounds[:-1], np.diff(bounds))
    counts = np.arange(len(keys)) - group_starts
    for start, stop in split_by_weight(counts, batch_size):
        chunk = slice(start, stop)
        yield np.repeat(np.arange(start, stop), counts[chunk]), concat_ranges(
            group_starts[chunk], counts[chunk]
        )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge connected components along new edges. Each component's root is its lowest row index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def binary_to_matrix(values: pa.Array, dtype: str) -> np.ndarray:
    """Decode a non-empty array of equal-length binary values into a matrix, one row per value."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)
