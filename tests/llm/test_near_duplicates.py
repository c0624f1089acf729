"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
from unittest import mock

import pytest

from tallymill.llm import jobs, near_duplicates
from tallymill.llm.chosen_paths import plan_paths
from tallymill.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import make_documents_df, generate_words, text, split_words
from tests.support import assert_rows_equal, collect_rows


def brute_force_near_duplicates(docs):
    shingles = {}
    for doc_id, content in docs:
        words = split_words(content)
        starts = range(max(len(words) - 4, 1))
        shingles[doc_id] = (
            {" ".join(words[n : n + 5]) for n in starts} if words else {content or ""}
        )
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for left, right in itertools.combinations(shingles, 2):
        small, large = sorted((shingles[left], shingles[right]), key=len)
        if 5 * len(small) >= 4 * len(large) and 9 * len(small & large) >= 4 * (
            len(small) + len(large)
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in shingles]


def generate_variants(base_words, count, max_changes, seed):
    rng = random.Random(seed)
    for _ in range(count):
        variant = list(base_words)
        for _ in range(rng.randint(0, max_changes)):
            variant[rng.randrange(len(variant))] = f"x{rng.random()}"[3:]
        yield " ".join(variant)


def test_sample_corpus_matches_brute_force(spark, sample_data):
    docs = collect_rows(
        spark.read.parquet(f"{sample_data}/documents.parquet").select("doc_id", "text")
    )
    clusters_df = jobs.near_duplicate_classes(spark, sample_data)
    assert_rows_equal(
        clusters_df.select("doc_id", "class_id", "n_links"),
        brute_force_near_duplicates(docs),
    )


@pytest.mark.parametrize("bucket_size", [12, 256])
def test_dense_clusters_chains_and_shared_passage_match_brute_force(spark, bucket_size):
    chain_words = generate_words(400, 1)
    long_doc_words = generate_words(30_000, 5)
    texts = [
        *generate_variants(generate_words(150, 2), 90, 3, 0),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)),
        *(f"{text(70, 3)} {text(30, seed)}" for seed in range(100, 200)),
        *generate_variants(long_doc_words, 3, 40, 1),
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        recall=0.9999,
        bucket_size=bucket_size,
    )
    assert_rows_equal(
        clusters_df.select("doc_id", "class_id", "n_links"),
        brute_force_near_duplicates(enumerate(texts)),
    )


def test_deduplication_keeps_lowest_doc_id_per_cluster(spark):
    chain_words = generate_words(300, 1)
    texts = [
        *generate_variants(generate_words(150, 2), 30, 4, 0),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 7)),
        *(text(40, seed) for seed in range(100, 110)),
    ] * 2
    random.Random(0).shuffle(texts)
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, enumerate(texts)), recall=0.9999
    )
    expected_ids = {
        (cluster_id,)
        for _, cluster_id, _ in brute_force_near_duplicates(enumerate(texts))
    }
    assert_rows_equal(deduped_df.select("doc_id"), list(expected_ids))


def test_large_cluster_counts_links_without_pairwise_comparison(spark):
    # A pairwise comparison of these documents would generate 200 million pairs.
    base_text, num_docs = text(100, 7), 20_000
    docs_df = spark.range(num_docs).selectExpr(
        "id AS doc_id", f"concat('{base_text} x', id) AS text"
    )
    with mock.patch.object(
        near_duplicates, "map_groups", wraps=near_duplicates.map_groups
    ) as spy:
        clusters_df = cluster_near_duplicates(docs_df)
    assert_rows_equal(
        clusters_df.groupBy("class_id", "n_links").count(),
        [(0, num_docs - 1, num_docs)],
    )
    assert sum(call.args[0].count() for call in spy.call_args_list) < 2 * num_docs


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    rows = []
    for pair_id in range(600):
        base_words = generate_words(54, pair_id)
        rows += [
            (2 * pair_id, " ".join(base_words)),
            (2 * pair_id + 1, " ".join(base_words[: 44 if pair_id < 500 else 43])),
        ]
    linked_ids = collect_rows(
        cluster_near_duplicates(make_documents_df(spark, rows))
        .filter("n_links > 0")
        .select("doc_id")
    )
    assert len(linked_ids) >= 994 and max(linked_ids) < (1000,)
    assert plan_paths(0.8, 0.9).runs < plan_paths(0.8, 0.999).runs


def test_handles_edge_case_rows(spark):
    rows = [
        (5, None),
        (4, ""),
        (6, "?!"),
        (7, "A b"),
        (7, "A b"),
        (None, "a, B"),
        (7, "other"),
    ]
    docs_df = make_documents_df(spark, rows)
    assert_rows_equal(
        cluster_near_duplicates(docs_df).drop("doc"),
        [
            (4, 4, True, 1, 1),
            (5, 4, False, 1, 1),
            (6, 6, True, 0, 0),
            (None, None, True, 1, 1),
            (7, None, False, 1, 1),
            (7, 7, True, 0, 0),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df.union(docs_df))
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(4, ""), (6, "?!"), (None, "a, B"), (7, "other")],
    )


def test_handles_empty_input(spark):
    assert_rows_equal(cluster_near_duplicates(make_documents_df(spark, [])), [])
