"""Tests for approximate vector search against exact inner product search."""

import math

import numpy as np
import pytest

from tallymill.llm import jobs
from tallymill.llm.neighbours import (
    _quantize_vectors,
    _build_rotation_matrix,
    build_index,
    search,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows_equal, create_df


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, "vec_id bigint, embedding array<float>")
    )


def compute_recall(result_df, vectors, query_ids, k):
    neighbours = result_df.orderBy("query_id", "rank").collect()
    hits = 0
    assert len(neighbours) == len(query_ids) * k
    for i, query_id in enumerate(query_ids):
        rows, scores = neighbours[i * k :][:k], (vectors * vectors[query_id]).sum(
            axis=1
        )
        assert [(row.query_id, row.rank) for row in rows] == [
            (query_id, n + 1) for n in range(k)
        ]
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], 1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        scores[query_id] = -np.inf
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / len(neighbours)


def test_recall_on_sample_embeddings(spark, sample_data):
    rows = (
        spark.read.parquet(f"{sample_data}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert (
        compute_recall(
            jobs.nearest_neighbours(spark, sample_data),
            vectors,
            range(0, len(rows), 20),
            20,
        )
        > 0.98
    )


def test_recall_across_blocks_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(1, 1, (3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))).astype(
        np.float32
    )
    vectors[::3] = 4 * vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id % 5 = 0"),
        10,
        block_values=10_000,
    )
    assert (
        compute_recall(result_df, vectors.astype(float), range(0, 3000, 5), 10) > 0.98
    )


def test_quantized_estimates_are_unbiased_and_match_predicted_error():
    rng = np.random.default_rng(1)
    rotation = _build_rotation_matrix(64, 64, seed=0)
    vectors = rng.normal(2, 1, (4000, 64))
    query = rng.normal(2, 1, 64)
    centroid = np.full(64, 2.0)
    codes, shift, scale, error = _quantize_vectors(vectors, centroid, rotation)
    signs = (
        np.array([np.unpackbits(np.frombuffer(code, np.uint8)) for code in codes]) * 2.0
        - 1
    )
    estimates = (
        query @ centroid + shift + scale * (signs @ ((query - centroid) @ rotation))
    )
    z_scores = (estimates - vectors @ query) / (
        error * np.linalg.norm(query - centroid)
    )
    assert abs(z_scores.mean()) < 0.1 and 0.9 < z_scores.std() < 1.1


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        *[(1, [2.0, 5.0])] * 4,
        (3, [-1.0, 0.0]),
        (4, [1.0] * 3),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = search(
        build_index(embeddings_df), embeddings_df.filter("vec_id NOT IN (1, 2, 3)"), 4
    )
    assert_rows_equal(result_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_when_no_neighbours_exist(spark, rows):
    assert_rows_equal(
        search(
            build_index(make_embeddings_df(spark, rows)),
            make_embeddings_df(spark, rows),
        ),
        [],
    )
