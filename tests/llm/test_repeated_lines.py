"""Tests for line deduplication, and for bit-parallel alignment against dynamic programming."""

import random
import re
from itertools import pairwise

import pytest

from tallymill.llm import jobs
from tallymill.llm.alignment import longest_common_subsequence, edit_distance
from tallymill.llm.repeated_lines import remove_repeated_lines
from tests import brute_force
from tests.llm.corpus import make_documents_df, text
from tests.support import assert_rows_equal, settings


def apply_random_edits(line, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def test_banded_edit_distance_matches_brute_force():
    rng = random.Random(0)
    for _ in range(8000):
        left = "".join(rng.choices("ab😀", k=rng.randint(0, 14)))
        max_edits = rng.randint(0, 5)
        right = apply_random_edits(left, rng.randint(0, 7), rng)
        distance = brute_force.edit_distance(left, right)
        assert edit_distance(left, right, max_edits) == (
            distance if distance <= max_edits else None
        )


def test_longest_common_subsequence_matches_brute_force():
    rng = random.Random(0)
    for _ in range(1000):
        left, right = (rng.choices("abcde", k=rng.randint(0, 20)) for _ in range(2))
        pairs = longest_common_subsequence(left, right)
        assert all(left[i] == right[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
        assert len(left) + len(right) - 2 * len(pairs) == brute_force.edit_distance(
            left, right, substitution=2
        )


@pytest.mark.parametrize(
    "max_edits, tile_lines", [(0, 1024), (1, 1024), (2, 5), (4, 1024)]
)
def test_line_dedup_matches_pairwise_comparison(spark, max_edits, tile_lines):
    rng = random.Random(max_edits)
    base_lines = ["".join(rng.choices("ab é", k=length)) for length in range(17, 112)]
    lines = [
        apply_random_edits(base, rng.randint(0, 4), rng)
        for base in base_lines * 5 + [base_lines[40]] * 70
    ]
    rng.shuffle(lines)
    long_lines = [(pos, line) for pos, line in enumerate(lines) if len(line) >= 20]
    duplicate_positions = {
        pos
        for i, (pos, line) in enumerate(long_lines)
        if any(
            edit_distance(line, other, max_edits) is not None
            for _, other in long_lines[:i]
        )
    }
    duplicate_positions |= {
        pos for pos, line in enumerate(lines) if line.strip() and line in lines[:pos]
    }
    starts = range(0, len(lines), 5)
    docs_df = make_documents_df(
        spark, [(start, "\n".join(lines[start : start + 5])) for start in starts]
    )
    assert_rows_equal(
        remove_repeated_lines(docs_df, max_edits, tile_lines=tile_lines).select(
            "row.doc_id", "text"
        ),
        [
            (
                n,
                "\n".join(
                    lines[pos]
                    for pos in range(n, n + 5)
                    if pos not in duplicate_positions
                ),
            )
            for n in starts
        ],
    )


def test_keeps_first_occurrence_of_each_line_in_sample_corpus(spark, sample_data):
    docs = (
        spark.read.parquet(f"{sample_data}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    seen_by_length = {}
    seen_short_lines = set()
    expected = []
    for doc in docs:
        retained_lines = []
        for line in doc.text.split("\n"):
            similar_length_lines = (
                other
                for n in range(-2, 3)
                for other in seen_by_length.get(len(line) + n, ())
            )
            candidates = (
                other
                for other in similar_length_lines
                if any(line[n : n + 6] in other[:22] for n in (0, 6, 12))
            )
            if len(line) < 20:
                if not line.strip() or line not in seen_short_lines:
                    retained_lines.append(line)
                seen_short_lines.add(line)
            else:
                if all(edit_distance(line, other, 2) is None for other in candidates):
                    retained_lines.append(line)
                seen_by_length.setdefault(len(line), set()).add(line)
        expected.append(
            (
                doc.doc_id,
                "\n".join(retained_lines),
                doc.text.count("\n") + 1 - len(retained_lines),
            )
        )
    assert_rows_equal(
        jobs.line_dedup(spark, sample_data).drop("removed_lines"), expected
    )


def test_removes_short_lines_only_if_non_blank_exact_duplicates(spark):
    rows = [(1, "Home\n\n \n}\nHome"), (2, "Homes\n\n \n}\nHome\n😀"), (3, "😀")]
    assert_rows_equal(
        remove_repeated_lines(make_documents_df(spark, rows)).select(
            "row.doc_id", "text", "removed"
        ),
        [(1, "Home\n\n \n}", [4]), (2, "Homes\n\n \n😀", [3, 4]), (3, "", [0])],
    )


def test_corpus_is_shuffled_only_once(spark, sample_data):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = jobs.line_dedup(spark, sample_data)
        result_df.collect()
    assert re.search(
        r"ReusedExchange \[doc#\d+, row#", result_df._jdf.queryExecution().toString()
    )


def test_handles_edge_case_rows(spark):
    line, long_line = text(8, 1), text(50_000, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, f"ok\n\nok\n{line}\n"),
        *[(None, f"{line}\n{line}!")] * 2,
        (4, long_line),
        (5, f"<{long_line}>"),
        (5, "short"),
    ]
    deduped_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert_rows_equal(
        deduped_df.select("row.doc_id", "text", "removed"),
        [
            (1, None, []),
            (2, "", []),
            (3, "ok\n\n", [2, 3]),
            *[(None, line, [1])] * 2,
            (4, long_line, []),
            (5, "", [0]),
            (5, "short", []),
        ],
    )
    assert_rows_equal(remove_repeated_lines(make_documents_df(spark, [])), [])
