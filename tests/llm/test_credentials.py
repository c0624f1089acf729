"""Test secret scanning against reference Python regexes. All credentials here are fake."""

import hashlib
import re

import pytest

from tallymill.llm import jobs
from tallymill.llm.credentials import find_secrets
from tests.llm.corpus import (
    write_corpus_dir,
    uses_python_worker,
    text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows

SECRET_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "token=secret: abcdefghijklmnop",
    '😀é ApiKey\' : "0123456789abcdef00" 😀 passwd=short PASSWORD=AKIA00000000000000',
    "AKIA0000000000000 AKIAAKIA0000000000 0123456789abcde 0123456789abcdef",
    "toKen=abcdefghijklmnop",
    f"{text(50_000, 1)} {'0123456789abcdef ' * 3000}{'a' * 100_000}",
]


def build_expected_report(doc_id, content):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, content or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(rule_index == i for _, rule_index, _ in spans) for i in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def run_secret_scan(spark, rows):
    schema = "doc_id bigint, text string, repository string, owner string"
    return find_secrets(add_conflicting_columns(create_df(spark, rows, schema)))


@pytest.mark.parametrize("source", ["sample", "odd", "empty"])
def test_base_spans_match_reference_regexes(spark, sample_data, tmp_path, source):
    rows = enumerate(EDGE_CASE_TEXTS if source == "odd" else [])
    data_dir = (
        sample_data
        if source == "sample"
        else write_corpus_dir(spark, tmp_path, documents=rows)
    )
    docs = collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    report = jobs.secret_scan(spark, data_dir)
    assert_rows_equal(
        report.select(report.columns[:5]), [build_expected_report(*doc) for doc in docs]
    )
    assert not uses_python_worker(report)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    rows = [(1, "😀 token = '0123456789abcdef'"), (2, "://u:passwd=Zq81LmT0pWx4@host")]
    report = jobs.secret_scan(spark, write_corpus_dir(spark, tmp_path, documents=rows))
    expected = [
        (1, "assign:2:27,hex:11:27", "assign:2:27,hex:11:27"),
        (2, "assign:5:24", "assign:5:24,url_password:5:24"),
    ]
    assert_rows_equal(
        report.select("doc_id", "base_sha256", "spans"),
        [
            (n, hashlib.sha256(base.encode()).hexdigest(), spans)
            for n, base, spans in expected
        ],
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_secret, live_secret, shared_secret = (
        f"token={value}" for value in ("Zq81LmT0pWx4", "Hn27VbR9sKy3", "Uj65GtE1oPw8")
    )
    rows = [
        *((n, example_secret, f"repo{n}", f"owner{n}") for n in range(3)),
        *((n, live_secret, f"repo{n}", "ada") for n in (3, 4, 5, 5)),
        (6, shared_secret, "repo", "ada"),
        (None, shared_secret, None, None),
        (7, "token=your_token_here", "repo", "ada"),
    ]
    findings = run_secret_scan(spark, rows).selectExpr("doc_id", "inline(secrets)")
    assert_rows_equal(
        findings.select("doc_id", "start", "repositories", "owners", "verdict"),
        [
            *((n, 6, 3, 3, "example") for n in range(3)),
            *((n, 6, 3, 1, "live") for n in (3, 4, 5)),
            *((n, 6, 2, 2, "shared") for n in (6, None)),
            (7, 6, 1, 1, "placeholder"),
        ],
    )


def test_detects_extended_secret_types_and_only_single_owner_opaque_tokens(spark):
    shared_token = "Qw3Rt5Yu7Io9Pk1Jh2Gz4Xv6Nm8Ls0WrTy"
    unique_token = "Mn4Bv6Cx8Zl0Kj2Hg1Ys3Qw5Rt7Ui9OpLk"
    content = f"é {shared_token} {unique_token} https://ada:Tr0ub4dor-x@host xoxb-11-22-AbCdEfGh"
    rows = [(0, content, "a", "ada"), (1, shared_token, "b", "bo")]
    findings = collect_rows(
        run_secret_scan(spark, rows)
        .selectExpr("inline(secrets)")
        .select("kind", "start", "stop")
    )
    assert {kind: content[start:stop] for kind, start, stop in findings} == {
        "opaque": unique_token,
        "url_password": "Tr0ub4dor-x",
        "slack": "xoxb-11-22-AbCdEfGh",
    }
    assert len(findings) == 3
