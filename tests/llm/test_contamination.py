"""Test benchmark decontamination against a brute-force sliding-window search."""

import math
import random

import pytest

from tallymill.llm import jobs
from tallymill.llm.contamination import drop_contaminated, find_contamination
from tallymill.llm.expected_sql import BENCHMARK_OVERLAP_SQL
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    write_corpus_dir,
    make_documents_df,
    text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, create_df, get_sample_dir


def items(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, "item_id bigint, text string")
    )


def brute_force_contamination(doc_id, content, benchmark, min_containment):
    doc_words = split_words(content)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in benchmark:
        item = split_words(item)
        window_size, ngram_size = min(len(item), 10), min(len(item), 3)
        for item_start in range(len(item) - window_size + 1 if item else 0):
            for doc_start in range(len(doc_words) - window_size + 1):
                word_hits = [
                    doc_words[doc_start + n] == item[item_start + n]
                    for n in range(window_size)
                ]
                ngram_hits = [
                    all(word_hits[n : n + ngram_size])
                    for n in range(window_size - ngram_size + 1)
                ]
                if sum(ngram_hits) >= math.ceil(min_containment * len(ngram_hits)):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_item_ids.add(item_id)
    return doc_id, len(doc_words), len(hit_positions), sorted(matched_item_ids)


def test_overlap_matches_sql_on_sample_corpus(spark):
    data_dir = get_sample_dir("sf0.001")
    report = jobs.benchmark_overlap(spark, data_dir)
    assert_matches_corpus_sql(report, BENCHMARK_OVERLAP_SQL, data_dir)
    assert not report.filter("contaminated").isEmpty()


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_matches_brute_force_on_repetitive_texts_of_varying_length(spark, containment):
    rng = random.Random(0)
    vocabulary = ["a", "A,", "É", "averyveryverylongword1", "averyveryverylongword2"]
    docs = [(n, " ".join(rng.choices(vocabulary, k=n))) for n in range(70)]
    benchmark = [
        (n, " ".join(rng.choices(vocabulary, k=n)))
        for n in (0, 2, 4, 6, 9, 10, 11, 25, 40)
    ]
    result = find_contamination(
        make_documents_df(spark, docs),
        items(spark, benchmark),
        min_containment=containment,
    )
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "item_ids"),
        [brute_force_contamination(*doc, benchmark, containment) for doc in docs],
    )


def test_handles_edge_case_rows(spark):
    passage = text(12, 1)
    rows = [
        (1, None),
        (2, ""),
        (None, "Yes!"),
        *[(3, passage)] * 2,
        (3, "clean"),
        (4, f"{text(90_000, 2, 'qz')} {passage}"),
    ]
    docs = make_documents_df(spark, rows)
    benchmark = items(
        spark, [(10, passage), (10, passage), (9, passage), (None, "yes"), (5, None)]
    )
    assert_rows_equal(
        find_contamination(docs, benchmark).select(
            "doc_id", "n_words", "n_hit", "item_ids"
        ),
        [
            (1, 0, 0, []),
            (2, 0, 0, []),
            (None, 1, 1, []),
            (3, 12, 12, [9, 10]),
            (3, 1, 0, []),
            (4, 90_012, 12, [9, 10]),
        ],
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_rows_equal(
        clean_docs.select("doc_id", "text"), [(1, None), (2, ""), (3, "clean")]
    )


@pytest.mark.parametrize("docs, benchmark", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, tmp_path, docs, benchmark):
    data_dir = write_corpus_dir(spark, tmp_path, documents=docs, benchmark=benchmark)
    assert_matches_corpus_sql(
        jobs.benchmark_overlap(spark, data_dir), BENCHMARK_OVERLAP_SQL, data_dir
    )
