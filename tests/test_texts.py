"""Test the text processing jobs on full documents."""

from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import col, lit, repeat

from tallymill.functions import characters
from tallymill.plans.texts import documents, jobs
from tallymill.sources.tables import read_table
from tests import brute_force
from tests.support import assert_rows_equal, create_df, collect_rows, get_sample_dir


def test_text_jobs_on_known_inputs(spark, odd_data):
    assert_rows_equal(
        jobs.remove_char_runs(spark, odd_data),
        [(1, "a"), (2, ""), (3, None), (4, "\n\n x"), (5, "xyxyyxyx")],
    )
    assert (5, "xx") in collect_rows(
        jobs.remove_char_runs(spark, odd_data, run_length=2)
    )
    assert_rows_equal(
        jobs.remove_char_runs_fully(spark, odd_data),
        [(1, "acb", 4), (2, "", 0), (3, None, None), (4, "𝐚 x", 4), (5, "", 8)],
    )
    assert_rows_equal(
        jobs.shortest_covering_span(spark, odd_data),
        [(1, 4), (2, 0), (3, None), (4, 5), (5, 2)],
    )


def sliding_window_span(text):
    window_counts = Counter()
    start = 0
    min_length = len(text)
    num_distinct = len(set(text))
    for end, character in enumerate(text, start=1):
        window_counts[character] += 1
        while window_counts[text[start]] > 1:
            window_counts[text[start]] -= 1
            start += 1
        if len(window_counts) == num_distinct:
            min_length = min(min_length, end - start)
    return min_length


def test_text_jobs_match_reference_on_sample_documents(spark):
    data_dir = get_sample_dir("sf0.001")
    texts = collect_rows(read_table(spark, data_dir, "documents"))
    assert_rows_equal(
        jobs.shortest_covering_span(spark, data_dir),
        [(i, sliding_window_span(text)) for i, text in texts],
    )
    assert_rows_equal(
        jobs.remove_char_runs(spark, data_dir),
        [(i, brute_force.remove_runs(t, 3)) for i, t in texts],
    )
    assert_rows_equal(
        jobs.remove_char_runs_fully(spark, data_dir).drop("removed_chars"),
        [(i, brute_force.remove_runs_fully(text, 2)) for i, text in texts],
    )


def test_deeply_nested_runs_are_removed_in_linear_time(spark):
    half = "abcde" * 100_000
    df = create_df(spark, [(1, f"<{half}{half[::-1]}>")], "documents")
    assert_rows_equal(documents.compress_texts_fully(df, 2), [(1, "<>", 1_000_000)])
    assert_rows_equal(documents.compute_shortest_covering_spans(df), [(1, 1_000_002)])


def test_text_udf_limits_results_in_memory_for_large_batch(spark):
    class TrackedResult(str):
        held = 0

        def __del__(self):
            TrackedResult.held -= 1

    def make_tracked_result(_):
        TrackedResult.held += 1
        return TrackedResult(TrackedResult.held)

    live_count = characters._apply_text_udf(
        make_tracked_result, pa.string(), repeat(lit("ab"), 50_000)
    )
    counts = [
        count
        for (count,) in collect_rows(
            spark.range(0, 300, 1, 1).select(live_count.cast("int"))
        )
    ]
    assert len(counts) == 300
    assert max(counts) <= 20


def test_text_udf_preserves_row_alignment_across_chunks(spark):
    long_text = "ab" * 300_000
    cases = [
        (None, None, None, None),
        (f"{long_text}ccc", long_text, f"{long_text}c", 3),
        ("", "", "", 0),
        ("😀😀😀é", "é", "😀é", 2),
        (f"cc{long_text}", f"cc{long_text}", long_text, 3),
    ] * 2
    df = create_df(
        spark, [(n, case[0]) for n, case in enumerate(cases)], "documents"
    ).coalesce(1)
    text = col("text")
    result = df.select(
        "doc_id",
        characters.remove_runs(text, 3),
        characters.remove_runs_fully(text, 2),
        characters.covering_span(text),
    )
    assert_rows_equal(result, [(n, *case[1:]) for n, case in enumerate(cases)])
    chained_result = df.select(
        characters.covering_span(characters.remove_runs(text, 3))
    )
    assert_rows_equal(chained_result, [(None,), (2,), (0,), (1,), (3,)] * 2)
