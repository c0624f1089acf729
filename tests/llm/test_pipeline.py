"""Tests for the corpus pipeline, using synthetic documents that target each stage."""

import pytest
from pyspark.sql.functions import col

from corpus_pipeline import STAGES, drop_repeated_lines, run
from tallymill.llm.tables import CORPUS_SCHEMAS
from tests.llm.corpus import write_corpus_dir, text, add_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_rows

ALPHABETS = {"la": "aeiklmnst", "gr": "αβγδεζηθ"}


def make_latin_text(num_words, seed):
    return text(num_words, seed, ALPHABETS["la"])


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean_rows = [
        (n, text(200, n, ALPHABETS[lang]), lang)
        for n, lang in enumerate(["la", "gr"] * 15)
    ]
    footer = make_latin_text(10, 100)
    benchmark_text = make_latin_text(20, 101)
    dirty_rows = [
        (40, "12345 !!!", "la"),
        (41, None, None),
        (42, f"{make_latin_text(50, 102)}\n{footer}", None),
        (43, f"{make_latin_text(50, 103)}\n{footer}.", "la"),
        (44, clean_rows[0][1], "la"),
        (45, f"{clean_rows[2][1]} tamlin sekani", "la"),
        (46, f"{make_latin_text(80, 104)} {benchmark_text.upper()}", "la"),
    ]
    data_dir = write_corpus_dir(
        spark,
        tmp_path,
        documents=clean_rows + dirty_rows,
        benchmark=[(1, benchmark_text)],
    )
    pieces_df = run(spark, data_dir, f"{tmp_path}/stages")
    remaining_ids = {row[0] for row in clean_rows + dirty_rows}
    for (stage_name, _), removed_ids in zip(STAGES, [{40, 41}, {44}, {45}, {46}]):
        stage_df, remaining_ids = (
            spark.read.parquet(f"{tmp_path}/stages/{stage_name}"),
            remaining_ids - removed_ids,
        )
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        assert_rows_equal(
            stage_df.select("doc_id"), [(doc_id,) for doc_id in remaining_ids]
        )
    assert_rows_equal(
        stage_df.filter("doc_id = 43").select("text", "n_chars"),
        [(make_latin_text(50, 103), len(make_latin_text(50, 103)))],
    )
    assert {
        doc_id for (doc_id,) in collect_rows(pieces_df.select("doc_id"))
    } == remaining_ids


def test_duplicate_document_with_short_lines_is_fully_removed(spark, tmp_path):
    original = f"{make_latin_text(30, 1)}\n\nSee also.\n \n{make_latin_text(30, 2)}"
    other = make_latin_text(30, 3)
    texts = [original, original, f"{other}\nSee also."]
    rows = [(n, content, len(content)) for n, content in enumerate(texts)]
    docs_df = create_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    assert_rows_equal(
        drop_repeated_lines(spark, docs_df, str(tmp_path)),
        [rows[0], (2, other, len(other))],
    )


@pytest.mark.parametrize("position, rows_left", [(0, 4), (1, 6), (2, 4), (3, 6)])
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, position, rows_left
):
    texts = [
        (None, make_latin_text(9, 1)),
        (1, None),
        (2, ""),
        *[(3, make_latin_text(9, 2))] * 2,
        (4, make_latin_text(40_000, 3)),
    ]
    rows = [(doc_id, content, "la", None, None) for doc_id, content in texts]
    docs_df = add_conflicting_columns(
        create_df(spark, rows, CORPUS_SCHEMAS["documents"])
    )
    result_df = STAGES[position][1](
        spark, docs_df, write_corpus_dir(spark, tmp_path, benchmark=[(None, None)])
    )
    actual_rows = collect_rows(result_df)
    assert result_df.dtypes == docs_df.dtypes
    assert len(actual_rows) == rows_left and set(actual_rows) <= set(
        collect_rows(docs_df)
    )


def test_handles_empty_input(spark, tmp_path):
    assert_rows_equal(
        run(spark, write_corpus_dir(spark, tmp_path, documents=[], benchmark=[])), []
    )


def test_resume_after_failure_skips_completed_stages(spark, tmp_path, monkeypatch):
    stage_calls = []

    def make_drop_stage(doc_id):
        def run_stage(spark, docs_df, data_dir):
            stage_calls.append(doc_id)
            if stage_calls == [1, 2]:
                (tmp_path / "stages/second").mkdir()
                raise ConnectionError("The cluster is gone.")
            return docs_df.filter(col("doc_id") != doc_id)

        return run_stage

    monkeypatch.setattr(
        "corpus_pipeline.STAGES",
        [("first", make_drop_stage(1)), ("second", make_drop_stage(2))],
    )
    data_dir = write_corpus_dir(
        spark, tmp_path, documents=[(n, make_latin_text(5, n)) for n in (1, 2, 3)]
    )
    with pytest.raises(ConnectionError):
        run(spark, data_dir, f"{tmp_path}/stages")
    with pytest.raises(FileExistsError):
        run(spark, data_dir, f"{tmp_path}/stages")
    for _ in range(2):
        result_df = run(spark, data_dir, f"{tmp_path}/stages", resume=True)
        assert_rows_equal(result_df.select("doc_id"), [(3,)])
    assert stage_calls == [1, 2, 2]


@pytest.mark.parametrize("left_over", ["part-0.parquet", "_temporary"])
def test_fails_fast_on_partial_stage_output(spark, tmp_path, left_over):
    (tmp_path / "stages/packing").mkdir(parents=True)
    (tmp_path / "stages/packing" / left_over).touch()
    with pytest.raises(FileExistsError, match="packing"):
        run(
            spark,
            write_corpus_dir(spark, tmp_path, documents=[]),
            f"{tmp_path}/stages",
            resume=True,
        )
    assert [path.name for path in (tmp_path / "stages").rglob("*")] == [
        "packing",
        left_over,
    ]
