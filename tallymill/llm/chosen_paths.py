"""Candidate generation for set similarity joins using the Chosen Path algorithm.

Follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each
shingle set is represented by a MinHash sketch. Sets are recursively bucketed by shared samples
until a bucket is small enough for brute-force comparison or splitting no longer reduces the number
of pairs. Independent runs raise recall to the target.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from tallymill.llm.batches import (
    iter_pairs_within_groups,
    map_groups,
    map_text_batches,
    binary_to_matrix,
    find_run_boundaries,
    union_components,
)
from tallymill.llm.documents import KEY_TYPE
from tallymill.llm.shingles import iter_shingle_sets
from tallymill.operators.joins import skew_join
from tallymill.sources.folders import materialize

SKETCH_SAMPLES = 128
_PERMUTATIONS = (
    np.random.default_rng(0).integers(1 << 32, size=SKETCH_SAMPLES, dtype=np.uint32) | 1
)
_SHINGLE_BATCH_SIZE = 4096
_PAIR_BATCH_SIZE = 1 << 15


class PathPlan(NamedTuple):
    """Chosen Path parameters. Each split has `branches` branches of `samples` sketch samples each.

    There are `runs` independent initial splits. Two sets in a small bucket are verified if their
    sketches match on at least `min_agreement` samples.
    """

    samples: int
    branches: int
    runs: int
    min_agreement: int


def plan_paths(threshold: float, recall: float) -> PathPlan:
    """Choose parameters that find a pair at `threshold` with probability `recall`, at any depth."""
    if not (0.3 <= threshold < 1 and 0 < recall <= 0.9999):
        raise ValueError(
            "The threshold must be from 0.3 to below 1, and the recall up to 0.9999."
        )
    samples = max(round(math.log(0.4) / math.log(threshold)), 1)
    branches = math.ceil(2 / threshold**samples)
    match_counts = np.arange(SKETCH_SAMPLES + 1)
    pmf = np.array([float(math.comb(SKETCH_SAMPLES, count)) for count in match_counts])
    pmf *= threshold**match_counts * (1 - threshold) ** (SKETCH_SAMPLES - match_counts)
    min_agreement = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 10))
    pmf = pmf[min_agreement:]
    collision_prob = (match_counts[min_agreement:] / SKETCH_SAMPLES) ** samples
    # Probability that at least one path survives all later splits. No corpus reaches depth 64.
    survival_prob = np.ones(len(collision_prob))
    for _ in range(64):
        survival_prob = 1 - (1 - collision_prob * survival_prob) ** branches
    runs = 1
    while pmf @ (1 - (1 - collision_prob * survival_prob) ** runs) < recall:
        runs += 1
    return PathPlan(samples, branches, runs, min_agreement)


def sketch_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute a MinHash `sketch` for each (`doc`, `text`) row.

    The result also has the shingle set's digest (`content`) and size (`shingles`).
    """
    schema = f"doc {KEY_TYPE}, content binary, shingles int, sketch binary"
    return map_text_batches(
        texts, partial(_compute_minhash_sketches, size=shingle_words), schema
    )


def _compute_minhash_sketches(batch: pa.RecordBatch, size: int) -> Iterator[list]:
    """Compute MinHash sketches, keeping the low 16 bits of the minimum under each permutation."""

    def compute_sketch(shingles: np.ndarray) -> bytes:
        hashes32 = shingles.astype(np.uint32)[:, None]
        chunk_minima = (
            (hashes32[start : start + _SHINGLE_BATCH_SIZE] * _PERMUTATIONS).min(axis=0)
            for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE)
        )
        return reduce(np.minimum, chunk_minima).astype("<u2").tobytes()

    shingle_sets = list(iter_shingle_sets(batch["text"], size))
    yield [
        batch["doc"],
        *(
            list(map(func, shingle_sets))
            for func in (xxhash.xxh3_128_digest, len, compute_sketch)
        ),
    ]


def _extend_paths(members: DataFrame, samples: int, branches: int) -> DataFrame:
    """Extend each `path` into `branches` child paths, using sketch samples chosen by its hash."""
    df = members.withColumnRenamed("path", "parent")
    df = df.withColumn("branch", explode(sequence(lit(1), lit(branches))))
    sample_indices = (
        pmod(xxhash64("parent", "branch", lit(n)), SKETCH_SAMPLES)
        for n in range(samples)
    )
    sample_values = (
        col("sketch").substr((2 * idx + 1).cast("int"), lit(2))
        for idx in sample_indices
    )
    return df.withColumn("path", xxhash64("parent", "branch", *sample_values))


def find_candidate_groups(
    sketches: DataFrame, plan: PathPlan, bucket_size: int
) -> DataFrame:
    """Return overlapping groups (`group`, `size`, `doc`) that cover nearly all similar pairs."""
    size = col("size")
    member_cols = ["path", "size", "doc", "sketch"]
    paths = _extend_paths(
        sketches.withColumn("path", lit(0)), plan.samples, plan.runs
    ).select("path", "doc")
    sizes = paths.groupBy("path").agg(F.count("*").alias("size")).filter(size > 1)
    # Most sets fall only into singleton buckets, so drop those before joining the sketches.
    members = materialize(
        skew_join(paths, sizes, ["path"]).join(sketches, "doc").select(*member_cols)
    )
    levels, dense_groups = [members], []
    while not (large_buckets := members.filter(size > bucket_size)).isEmpty():
        children = _extend_paths(
            large_buckets.withColumnRenamed("size", "before"),
            plan.samples,
            plan.branches,
        )
        sizes = children.groupBy("parent", "before", "path").agg(
            F.count("*").alias("size")
        )
        sizes = materialize(sizes.filter(size > 1))
        # Splitting a bucket of mostly similar sets only adds pairs, so keep it as one group.
        unsplittable = (
            sizes.groupBy("parent", "before")
            .agg(F.sum(F.pow(size, 2)).alias("pairs"))
            .filter(col("pairs") >= F.pow("before", 2))
        )
        unsplittable = materialize(unsplittable.select("parent"))
        dense_members = skew_join(
            large_buckets, unsplittable.toDF("path"), ["path"], "left_semi"
        )
        dense_groups.append(
            dense_members.select(col("path").alias("group"), "size", "doc")
        )
        next_paths = skew_join(sizes, unsplittable, ["parent"], "left_anti").select(
            "path", "size"
        )
        members = materialize(
            skew_join(children, next_paths, ["path"]).select(*member_cols)
        )
        levels.append(members)
    small_buckets = reduce(DataFrame.unionByName, levels).filter(size <= bucket_size)
    compare = partial(_group_similar_sketches, min_agreement=plan.min_agreement)
    groups = map_groups(
        small_buckets,
        "path",
        ["doc"],
        compare,
        f"group bigint, size bigint, doc {KEY_TYPE}",
    )
    return reduce(DataFrame.unionByName, dense_groups, groups)


def _group_similar_sketches(
    batch: pa.RecordBatch, min_agreement: int
) -> Iterator[list]:
    """Compare all pairs in each small bucket and yield connected components of similar sketches."""
    paths = batch["path"].to_numpy()
    sketches = binary_to_matrix(batch["sketch"], "<u2")
    roots = np.arange(len(batch))
    for later, earlier in iter_pairs_within_groups(paths, _PAIR_BATCH_SIZE):
        is_similar = (sketches[later] == sketches[earlier]).sum(axis=1) >= min_agreement
        roots = union_components(roots, later[is_similar], earlier[is_similar])
    bounds = find_run_boundaries(paths)
    sizes = np.bincount(roots)[roots]
    group_ids = paths ^ (roots - np.repeat(bounds[:-1], np.diff(bounds)))
    yield [group_ids[sizes > 1], sizes[sizes > 1], batch["doc"].filter(sizes > 1)]
