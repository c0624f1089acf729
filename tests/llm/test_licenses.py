"""Test licence scanning against a brute-force phrase search and on edited notices."""

import pytest

from tallymill.llm import jobs
from tallymill.llm.license_texts import BASE_PHRASES, NOTICES
from tallymill.llm.licenses import find_licenses, create_template_table
from tests.llm.corpus import (
    write_corpus_dir,
    make_documents_df,
    uses_python_worker,
    text,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    "...",
    "cc by",
    "CC BY-NC cc by nc cc cc by nc",
    "Released UNDER the\nMIT_License. under the mit licenses; under the mit licensé",
    "under the MİT license and the Apache License, Version 2.0",
    f"{text(60_000, 1)} under the mit license",
]


def build_expected_report(doc_id, content):
    words = split_words(content)
    matches = [
        (start, label)
        for label, phrase in BASE_PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({name for _, name in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("source", ["sample", "odd", "empty"])
def test_base_phrase_results_match_brute_force_search(
    spark, sample_data, tmp_path, source
):
    rows = enumerate(EDGE_CASE_TEXTS if source == "odd" else [])
    data_dir = (
        sample_data
        if source == "sample"
        else write_corpus_dir(spark, tmp_path, documents=rows)
    )
    docs = collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    report = jobs.license_scan(spark, data_dir)
    assert_rows_equal(
        report.drop("labels", "score"), [build_expected_report(*doc) for doc in docs]
    )
    assert not uses_python_worker(report)


def test_merges_adjacent_alignment_diagonals_into_one_verified_span(spark):
    notice = split_words(dict(NOTICES)["mit"])
    edited = [*notice[:12], "truly", "and", *notice[12:30], *notice[31:]]
    fragmented = [*notice[:20], text(40, 2), *notice[20:35], text(40, 3), *notice[35:]]
    texts = [
        f"one two {' '.join(edited)} end",
        " ".join(fragmented),
        dict(NOTICES)["gpl-2"],
    ]
    result = find_licenses(
        make_documents_df(spark, enumerate(texts)), create_template_table(spark)
    )
    matches = {row.doc_id: row.matches for row in result.collect()}
    (match,) = matches[0]
    assert (match.label, match.start, match.stop, match.exact) == (
        "mit",
        2,
        2 + len(edited),
        False,
    )
    assert match.score == pytest.approx((len(notice) - 1) / len(edited))
    assert matches[1] == []
    assert [(match.label, match.exact) for match in matches[2]] == [("gpl-2", True)]


def test_handles_null_ids_and_duplicate_rows(spark):
    docs = make_documents_df(
        spark, [(None, "cc by nc"), (1, "cc by nc"), (1, "cc by nc"), (1, "x y z w")]
    )
    result = find_licenses(docs, create_template_table(spark)).selectExpr(
        "doc_id", "n_words", "size(matches)"
    )
    assert_rows_equal(result, [(None, 3, 1), (1, 3, 1), (1, 4, 0)])


def test_rejects_template_too_short_to_match(spark):
    with pytest.raises(ValueError, match="2 words"):
        find_licenses(
            make_documents_df(spark, []),
            create_template_table(spark, [("short", "public domain")]),
        )
