"""Nearest neighbour search by inner product, using random rotation and binary quantization.

Implements Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound
for Approximate Nearest Neighbor Search" (2024). Each vector's residual from the centroid is padded,
randomly rotated and quantized to its sign bits. Together with a few scalars, these bits give an
unbiased estimate of any inner product and an error bound. A vector is scored exactly only if its
upper bound reaches the scores of the neighbours found so far.
"""

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tallymill.llm.batches import ddl_to_arrow_schema, binary_to_matrix, concat_ranges
from tallymill.operators.joins import skew_join
from tallymill.operators.ranking import get_top_n_per_group
from tallymill.operators.rows import repartition_for_fanout
from tallymill.sources.folders import materialize

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_TILE_KEYS = ("dimensions", "query_block", "block")
_VALUES_PER_BATCH = 1 << 20


class QuantizedIndex(NamedTuple):
    """The quantized rows, the centroids keyed by dimension count, and the rotation parameters."""

    rows: DataFrame
    centres: dict[int, np.ndarray]
    min_bits: int
    seed: int


def build_index(
    vectors: DataFrame, min_bits: int = 256, sample_size: int = 4096, seed: int = 0
) -> QuantizedIndex:
    """Quantize valid (`vec_id`, `embedding`) rows to one bit per dimension, at least `min_bits`.

    Only the centroid is fitted, using at most `sample_size` rows. A row is skipped if its id is
    null, or its vector is null, empty, all zeros or contains a null or non-finite value. Other
    columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    sample = (
        valid_vectors.orderBy(xxhash64("vec_id", "embedding"))
        .limit(sample_size)
        .toArrow()
    )
    centroids = {
        dim: _to_embedding_matrix(rows).mean(axis=0)
        for dim, rows in _group_by_dimensions(sample)
    }
    schema = f"{valid_vectors.schema.toDDL()}, code binary, shift double, scale double, error double"
    schema = schema.replace(" NOT NULL", "")
    arrow_schema = ddl_to_arrow_schema(schema)

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_rotation = cache(_build_rotation_matrix)
        for batch in batches:
            for dim, rows in _group_by_dimensions(batch):
                centroid = centroids.get(dim, np.zeros(dim))
                codes = _quantize_vectors(
                    _to_embedding_matrix(rows),
                    centroid,
                    get_rotation(dim, min_bits, seed),
                )
                yield pa.record_batch([*rows.columns, *codes], schema=arrow_schema)

    return QuantizedIndex(
        valid_vectors.mapInArrow(quantize_batches, schema), centroids, min_bits, seed
    )


def search(
    index: QuantizedIndex,
    queries: DataFrame,
    top_k: int = 20,
    confidence: float = 2.5,
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return each query's `top_k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    Rows with the query's own id are excluded. `score` is the exact double-precision inner product,
    with ties broken by the smaller `vec_id`. The error bound is `confidence` standard deviations
    wide, which controls recall. Every query block is compared with every index block, and each
    block contains about `block_values` values.

    Queries have the same schema as the indexed vectors, and invalid queries return no rows. A query
    is compared only with vectors of the same dimension. Rows are deduplicated by id, keeping the
    highest score. If a query has fewer than `top_k` candidates, all are returned. Empty input
    returns an empty result.
    """
    index_rows = materialize(index.rows)
    queries = _filter_valid_vectors(queries)
    centroids, min_bits, seed, arrow_schema = *index[1:], ddl_to_arrow_schema(
        _RESULT_SCHEMA
    )

    def count_blocks(vectors: DataFrame, block_col: str) -> DataFrame:
        num_blocks = ceil(F.sum("dimensions") / block_values)
        return vectors.groupBy("dimensions").agg(num_blocks.alias(f"{block_col}s"))

    block_counts = materialize(
        count_blocks(index_rows, "block").join(
            count_blocks(queries, "query_block"), "dimensions"
        )
    )

    def group_by_tile(
        vectors: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        tile_rows = skew_join(vectors, block_counts, ["dimensions"]).select(
            *vectors.columns,
            pmod(xxhash64("vec_id", "embedding"), col(f"{block_col}s")).alias(
                block_col
            ),
            explode(sequence(lit(0), col(f"{other_block_col}s") - 1)).alias(
                other_block_col
            ),
        )
        return repartition_for_fanout(tile_rows, *_TILE_KEYS).groupBy(*_TILE_KEYS)

    def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        if not (len(query_block) and len(index_block)):
            return arrow_schema.empty_table()
        dim = index_block["dimensions"][0].as_py()
        quantizer_params = centroids.get(dim, np.zeros(dim)), _build_rotation_matrix(
            dim, min_bits, seed
        )
        results = _search_block(
            query_block, index_block, *quantizer_params, top_k, confidence
        )
        return pa.Table.from_batches(
            [pa.record_batch(columns, schema=arrow_schema) for columns in results]
        )

    tiles = group_by_tile(queries, "query_block", "block").cogroup(
        group_by_tile(index_rows, "block", "query_block")
    )
    best_scores = (
        tiles.applyInArrow(search_tile, _RESULT_SCHEMA)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = get_top_n_per_group(
        best_scores, ["query_id"], [desc("score"), "vec_id"], top_k
    )
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    return vectors.filter(
        col("vec_id").isNotNull()
        & forall("embedding", is_finite)
        & exists("embedding", lambda value: value != 0)
    ).select(
        col("vec_id").cast("bigint"), size("embedding").alias("dimensions"), "embedding"
    )


def _group_by_dimensions(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    dimensions = rows["dimensions"].to_numpy()
    return (
        (dim, rows.filter(dimensions == dim)) for dim in np.unique(dimensions).tolist()
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)


def _build_rotation_matrix(dimensions: int, min_bits: int, seed: int) -> np.ndarray:
    """Build a random rotation with orthonormal rows for vectors zero-padded to whole code bytes."""
    num_bits = 8 * math.ceil(max(dimensions, min_bits) / 8)
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimensions))
    )[0].T


def _quantize_vectors(
    vectors: np.ndarray, centroid: np.ndarray, rotation: np.ndarray
) -> list:
    """Compute the `code`, `shift`, `scale` and `error` columns.

    A vector's inner product with a query q is estimated as
    dot(q, centroid) + shift + scale * dot(signs, (q - centroid) @ rotation),
    with a standard deviation of error * norm(q - centroid).
    """
    residuals = vectors - centroid
    num_bits = rotation.shape[1]
    rotated = residuals @ rotation
    norms = np.linalg.norm(residuals, axis=1)
    sign_projections = np.abs(rotated).sum(axis=1) / math.sqrt(num_bits)
    cosines = np.divide(
        sign_projections, norms, out=np.ones(len(vectors)), where=norms > 0
    )
    return [
        [code.tobytes() for code in np.packbits(rotated > 0, axis=1)],
        residuals @ centroid,
        norms / cosines / math.sqrt(num_bits),
        norms * np.sqrt(np.maximum(1 / cosines**2 - 1, 0) / (num_bits - 1)),
    ]


def _search_block(
    query_block: pa.Table,
    index_block: pa.Table,
    centroid: np.ndarray,
    rotation: np.ndarray,
    top_k: int,
    confidence: float,
) -> Iterator[list]:
    """Yield candidates for each query's `top_k` from an index block, one query batch at a time."""
    ids = index_block["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(index_block)
    shift, scale, error = (
        index_block[name].to_numpy() for name in ("shift", "scale", "error")
    )
    signs = (
        np.unpackbits(binary_to_matrix(index_block["code"], "u1"), axis=1).astype(
            np.float32
        )
        * 2
        - 1
    )
    # Over-fetch so that `top_k` ids remain after removing duplicates and the query's own id.
    fetch_k = min(top_k + 1 + len(ids) - len(np.unique(ids)), len(ids))
    for batch in query_block.to_batches(max(_VALUES_PER_BATCH // len(ids), 1)):
        query_ids = batch["vec_id"].to_numpy()
        queries = _to_embedding_matrix(batch)
        distances = np.linalg.norm(queries - centroid, axis=1, keepdims=True)
        directions = (
            (queries - centroid) @ rotation / np.where(distances > 0, distances, 1)
        )
        upper_bounds = (
            directions.astype(np.float32) @ signs.T
        ) * scale + confidence * error
        upper_bounds = upper_bounds * distances + shift + (queries @ centroid)[:, None]

        shortlist = np.argpartition(upper_bounds, -fetch_k, axis=1)[
            :, -fetch_k:
        ].ravel()
        query_idx = np.repeat(np.arange(len(batch)), fetch_k)
        cutoff = (
            _compute_inner_products(queries, vectors, query_idx, shortlist)
            .reshape(-1, fetch_k)
            .min(axis=1)
        )
        is_candidate = upper_bounds >= (cutoff - 1e-9 * np.abs(cutoff))[:, None]
        is_candidate[query_idx, shortlist] = True

        query_idx, vector_idx = np.nonzero(is_candidate & (query_ids[:, None] != ids))
        scores = _compute_inner_products(queries, vectors, query_idx, vector_idx)
        counts = np.bincount(query_idx)
        top_positions = concat_ranges(
            np.cumsum(counts) - counts, np.minimum(counts, fetch_k)
        )
        top_idx = np.lexsort((ids[vector_idx], -scores, query_idx))[top_positions]
        yield [query_ids[query_idx[top_idx]], ids[vector_idx[top_idx]], scores[top_idx]]


def _compute_inner_products(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Score the given pairs exactly, summing each separately so that equal vectors always tie."""
    scores = np.empty(len(vector_idx))
    chunk_size = max(_VALUES_PER_BATCH // 16 // vectors.shape[1], 1)
    for start in range(0, len(vector_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = (queries[query_idx[chunk]] * vectors[vector_idx[chunk]]).sum(
            axis=1
        )
    return scores
