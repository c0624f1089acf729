"""Jaccard similarity self-join of documents on word shingles, using Chosen Path candidate groups.

Candidate groups overlap heavily, so pairs are never materialized as rows. Each shingle set is
assigned one primary group, and each pair of primary groups that share a bucket is verified once,
exactly, in tiles of bounded size. A tile returns only an edge count and a cluster label per set. In
a large group of near duplicates, the triangle inequality guarantees that all sets close to the
centroid match, so their edges are counted without pairwise comparison.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    mode,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.batches import map_groups, find_run_boundaries, union_components
from tallymill.llm.chosen_paths import find_candidate_groups, plan_paths, sketch_texts
from tallymill.llm.documents import (
    KEY_TYPE,
    select_keyed_texts,
    deduplicate_documents,
    keep_documents,
)
from tallymill.llm.shingles import iter_shingle_sets
from tallymill.operators.graphs import connected_components
from tallymill.operators.joins import skew_join
from tallymill.operators.ranking import get_top_n_per_group
from tallymill.operators.summaries import union_by_name
from tallymill.sources.folders import materialize

THRESHOLD = 0.8
SHINGLE_WORDS = 5
RECALL = 0.999
BUCKET_SIZE = 256
# Sets with more shingles than this count as multiple sets when sizing blocks.
_TYPICAL_SHINGLE_COUNT = 1024
_PANEL_SETS = 15
_COLUMN_BATCH_SIZE = 4096


class _SelfJoinResult(NamedTuple):
    """The sketched rows, distinct shingle sets, similarity edges and cluster roots of a self-join."""

    sketched: DataFrame
    sets: DataFrame
    links: DataFrame
    roots: DataFrame


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per document: its key `doc`, `doc_id`, `class_id` (the smallest id in its
    connected component), `is_first` (whether it is that document), `n_links` (the number of other
    documents it matches) and `n_copies` (how many of those have an identical shingle set). There
    are no false positives. A pair at the threshold is found with probability `recall`, and more
    similar pairs with higher probability. `bucket_size` only controls task size.

    A text shorter than one shingle is treated as a single shingle, and a text without words matches
    only identical text. Null text is treated as empty, and texts are never truncated. Null ids sort
    first, rows with the same id and text are deduplicated, other columns are ignored, and empty
    input returns an empty result.
    """
    return _assign_document_clusters(
        _self_join(docs, threshold, shingle_words, recall, bucket_size)
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep one full row for the first document of each cluster (see `cluster_near_duplicates`).

    Each set is keyed by its first document, so sets with no smaller root identify the rows to keep.
    """
    join_result = _self_join(docs, threshold, shingle_words, recall, bucket_size)
    return keep_documents(
        docs, join_result.sets.join(join_result.roots, "doc", "left_anti")
    )


def _self_join(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    recall: float,
    bucket_size: int,
) -> _SelfJoinResult:
    plan = plan_paths(threshold, recall)
    texts = select_keyed_texts(docs)
    sketches = materialize(sketch_texts(texts, shingle_words))
    shingle_sets = materialize(
        sketches.groupBy("content").agg(
            F.min("doc").alias("doc"),
            count_distinct("doc").alias("copies"),
            F.min("shingles").alias("shingles"),
            F.min("sketch").alias("sketch"),
        )
    )
    candidates = materialize(
        _assign_primary_groups(find_candidate_groups(shingle_sets, plan, bucket_size))
        .join(shingle_sets.select("doc", "copies", "shingles"), "doc")
        .join(deduplicate_documents(texts), "doc")
    )
    members = _mark_cluster_cores(candidates, shingle_words, threshold, bucket_size)
    edges = materialize(
        _compute_similarity_edges(members, shingle_words, threshold, bucket_size)
    )
    roots = connected_components(edges.select("doc", "lowest").toDF("source", "target"))
    return _SelfJoinResult(
        sketches, shingle_sets, edges, roots.withColumnRenamed("node", "doc")
    )


def _assign_primary_groups(groups: DataFrame) -> DataFrame:
    """Collect each set's `groups` and store the (`size`, `group`) of the largest as its `home`."""
    return groups.groupBy("doc").agg(
        collect_list("group").alias("groups"),
        F.max(struct("size", "group")).alias("home"),
    )


def _mark_cluster_cores(
    candidates: DataFrame, size: int, threshold: float, block_size: int
) -> DataFrame:
    """Merge overlapping oversized groups and flag as `in_core` the sets known to match each other.

    Every run finds most of a large cluster, so each group is reassigned to the most common primary
    group of its sets. Each slice of the merged group is then compared with the centroid of the same
    small sample of its sets.
    """
    is_oversized = col("home.size") > block_size
    oversized = candidates.filter(is_oversized)
    regular = candidates.filter(~is_oversized).withColumn("in_core", lit(False))
    if oversized.isEmpty():
        return regular
    group_mapping = (
        oversized.select("home", explode("groups").alias("group"))
        .groupBy("group")
        .agg(mode("home", deterministic=True).alias("home"))
    )
    reassigned = skew_join(
        oversized.select("*", "home.group").drop("home"), group_mapping, ["group"]
    )
    num_slices = ceil(col("home.size") / block_size)
    sample = get_top_n_per_group(
        reassigned, ["home"], [xxhash64("doc"), "doc"], _PANEL_SETS
    )
    tile_rows = union_by_name(
        reassigned.withColumn("slice", pmod(xxhash64("doc"), num_slices)),
        sample.withColumn("slice", explode(sequence(lit(0), num_slices - 1))),
    ).withColumn("tile", xxhash64("home", "slice"))
    columns = candidates.columns

    def flag_core_sets(batch: pa.RecordBatch) -> Iterator[list]:
        shingle_sets = iter_shingle_sets(batch["text"], size)
        similarities = []
        is_sample = batch["position"].is_valid().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            find_run_boundaries(batch["tile"].to_numpy()).tolist()
        ):
            tile_sets = list(islice(shingle_sets, stop - start))
            sample_shingles = np.concatenate(
                list(compress(tile_sets, is_sample[start:stop]))
            )
            shingles, frequencies = np.unique(sample_shingles, return_counts=True)
            centroid = shingles[2 * frequencies > is_sample[start:stop].sum()]
            for shingle_set in compress(tile_sets, ~is_sample[start:stop]):
                overlap = len(np.intersect1d(shingle_set, centroid, assume_unique=True))
                similarities.append(
                    overlap / (len(shingle_set) + len(centroid) - overlap)
                )
        in_core = np.array(similarities) > (1 + threshold) / 2 + 1e-9
        yield [*batch.select(columns).filter(~is_sample).columns, in_core]

    schema = ", ".join(f"{name} {data_type}" for name, data_type in regular.dtypes)
    return regular.union(
        materialize(map_groups(tile_rows, "tile", [], flag_core_sets, schema))
    )


def _compute_similarity_edges(
    members: DataFrame, size: int, threshold: float, block_size: int
) -> DataFrame:
    """Return rows of a set key `doc`, a partial edge count `links` and the `lowest` connected set.

    Each primary group has a core part and a non-core part. Parts are split into blocks of bounded
    weight, and each block forms a tile with every block of every part that shares a candidate group.
    """
    members = members.withColumn("part", xxhash64("home", "in_core"))
    part_stats = materialize(
        members.groupBy("part").agg(
            ceil(
                F.sum(ceil(col("shingles") / _TYPICAL_SHINGLE_COUNT)) / block_size
            ).alias("slices"),
            F.sum("copies").alias("documents"),
            F.min("doc").alias("lowest"),
        )
    )
    members_with_stats = skew_join(members, part_stats, ["part"])
    group_parts = members_with_stats.select(
        explode("groups").alias("group"), "part", "slices"
    ).distinct()
    part_pairs = skew_join(
        group_parts, group_parts.toDF("group", "other", "other_slices"), ["group"]
    )
    block = xxhash64("part", pmod(xxhash64("doc"), "slices"))
    other_block = xxhash64("other", "other_slice")
    tile_rows = (
        skew_join(members, part_pairs.drop("group").distinct(), ["part"])
        .filter(~col("in_core") | (col("other") != col("part")))
        .withColumn("other_slice", explode(sequence(lit(0), col("other_slices") - 1)))
        .withColumn(
            "tile", xxhash64(least(block, other_block), greatest(block, other_block))
        )
        .select("tile", block.alias("block"), "doc", "copies", "text")
    )
    verify = partial(_verify_tile_pairs, size=size, threshold=threshold)
    schema = f"doc {KEY_TYPE}, lowest {KEY_TYPE}, links bigint"
    core_edges = members_with_stats.filter("in_core").select(
        "doc", "lowest", col("documents") - col("copies")
    )
    return map_groups(tile_rows, "tile", ["doc"], verify, schema).union(core_edges)


def _verify_tile_pairs(
    batch: pa.RecordBatch, size: int, threshold: float
) -> Iterator[list]:
    """Yield the `lowest` connected set and the edge count for each set with matches in a tile."""
    bounds = find_run_boundaries(batch["tile"].to_numpy())
    blocks = batch["block"].to_numpy()
    copy_counts = batch["copies"].to_numpy()
    shingle_sets = iter_shingle_sets(batch["text"], size)
    roots, edge_counts = np.zeros((2, len(batch)), dtype=np.int64)
    for start, stop in pairwise(bounds.tolist()):
        tile, rows = slice(start, stop), np.arange(stop - start)
        # In a tile with two blocks, count only cross-block edges.
        sides = blocks[tile] if (blocks[tile] != blocks[start]).any() else rows
        adjacency = (
            _compute_jaccard_matrix([next(shingle_sets) for _ in rows]) >= threshold
        ) & (sides[:, None] != sides)
        edge_counts[tile] = adjacency @ copy_counts[tile]
        roots[tile] = start + union_components(rows, *np.nonzero(adjacency))
    yield [
        batch["doc"].filter(edge_counts > 0),
        batch["doc"].take(roots[edge_counts > 0]),
        edge_counts[edge_counts > 0],
    ]


def _compute_jaccard_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities using a matrix product over shared shingles."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    frequencies = np.diff(find_run_boundaries(shingles[order]))
    is_partly_shared = (frequencies > 1) & (frequencies < len(sets))
    rows = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(is_partly_shared, frequencies)
    ]
    columns = np.repeat(
        np.arange(is_partly_shared.sum()), frequencies[is_partly_shared]
    )
    overlaps = np.full(
        (len(sets), len(sets)), (frequencies == len(sets)).sum(), dtype=np.float64
    )
    for start, stop in pairwise(find_run_boundaries(columns // _COLUMN_BATCH_SIZE)):
        incidence = np.zeros(
            (len(sets), columns[stop - 1] - columns[start] + 1), dtype=np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - columns[start]] = 1
        overlaps += incidence @ incidence.T
    return overlaps / (sizes[:, None] + sizes - overlaps)


def _assign_document_clusters(join_result: _SelfJoinResult) -> DataFrame:
    """Join each shingle set's cluster and edge count back to all documents with that set."""
    documents = join_result.sketched.select("doc", "content").distinct()
    edge_counts = join_result.links.groupBy("doc").agg(F.sum("links").alias("links"))
    set_clusters = (
        join_result.sets.join(edge_counts, "doc", "left")
        .join(join_result.roots, "doc", "left")
        .select(
            "content",
            coalesce("root", "doc").alias("root"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            (col("copies") - 1).alias("n_copies"),
        )
    )
    return skew_join(documents, set_clusters, ["content"]).select(
        "doc",
        "doc.doc_id",
        col("root.doc_id").alias("class_id"),
        (col("root") == col("doc")).alias("is_first"),
        "n_links",
        "n_copies",
    )
