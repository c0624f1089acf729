"""Tests for Zstandard WARC files, covering round trips and simulated corruption."""

import base64
import hashlib
import io

import pytest
import zstandard
from pyspark.errors import PythonException

from tallymill.llm import jobs
from tallymill.llm.expected_sql import ARCHIVED_PAGES_SQL
from tallymill.llm.warc import read_archives, resolve_revisits, write_archives
from tallymill.llm.warc_frames import read_records, build_skippable_frame
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    write_corpus_dir,
    text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

WARC_LIKE_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00" * 5
EDGE_CASE_PAGES = [
    *((n, "http://a.example/", "é" * 50) for n in (3, 1, 2)),
    *((n, None, "x" * 99) for n in (4, 5)),
    (6, "http://a.example/a b\r\nPage-ID: 9", None),
    (7, "", ""),
    *((n, "http://a.example/ü", WARC_LIKE_TEXT) for n in (-8, 9)),
    (10, "http://a.example/long", text(200_000, 1)),
]


def make_warc_record(block=b"hello", length=None, extra=b"", version=b"WARC/1.0"):
    headers = b"WARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nwarc-date:\r\n 2025-01-01T00:00:00Z"
    return b"%s\r\n%s%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        version,
        headers,
        extra,
        length or len(block),
        block,
    )


def read(data, max_record_bytes=1 << 20):
    return [
        record.error or record.block
        for record in read_records(io.BytesIO(data), max_record_bytes)
    ]


@pytest.mark.parametrize("source", ["sample", "odd", "empty"])
def test_archived_pages_match_reference_sql(spark, sample_data, tmp_path, source):
    rows = EDGE_CASE_PAGES if source == "odd" else []
    data_dir = (
        sample_data
        if source == "sample"
        else write_corpus_dir(spark, tmp_path, pages=rows)
    )
    assert_matches_corpus_sql(
        jobs.archive_pages(spark, data_dir), ARCHIVED_PAGES_SQL, data_dir
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 30], ids=["streamed", "whole"])
def test_payloads_round_trip_exactly(spark, tmp_path, whole_file_bytes):
    rows = [
        *EDGE_CASE_PAGES,
        EDGE_CASE_PAGES[1],
        (None, None, WARC_LIKE_TEXT),
        *((n, None, text(90, n)) for n in range(20, 400)),
    ]
    pages_df = add_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string, html string")
    )
    write_archives(pages_df, f"{tmp_path}/crawl", file_bytes=60_000)
    records_df = read_archives(
        spark, f"{tmp_path}/crawl", whole_file_bytes=whole_file_bytes
    )
    restored_df = resolve_revisits(records_df, "payload").selectExpr(
        "page_id", "string(nvl(payload, original.payload))"
    )
    assert_rows_equal(restored_df, [(page_id, html or "") for page_id, _, html in rows])
    magic_numbers = [
        path.read_bytes()[:4] for path in (tmp_path / "crawl").glob("part-*")
    ]
    assert magic_numbers.count(bytes.fromhex("5d2a4d18")) > 3


def test_reads_third_party_file_with_uncompressed_dictionary():
    digest_header = b"\r\nWARC-Block-Digest: sha1:" + base64.b32encode(
        hashlib.sha1(b"hello").digest()
    )
    dictionary = zstandard.train_dictionary(
        2000, [make_warc_record(text(50, n).encode()) for n in range(99)]
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress
    frames = (
        compress(make_warc_record(extra=digest_header))
        + build_skippable_frame(b"note")
        + compress(make_warc_record(bytes(400_000)))
    )
    assert read(build_skippable_frame(dictionary.as_bytes(), 0x184D2A5D) + frames) == [
        b"hello",
        bytes(400_000),
    ]
    assert "ictionary" in read(frames)[0]


@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (make_warc_record(length=4), "Content-Length"),
        (make_warc_record() + make_warc_record(), "Content-Length"),
        (make_warc_record()[:-1], "Content-Length"),
        (make_warc_record(version=b"HTTP/1.1"), "version"),
        (make_warc_record().replace(b"WARC-Type", b"Other"), "warc-type"),
        (make_warc_record(extra=b"\r\nno colon"), "malformed"),
        (make_warc_record(extra=b"\r\nWARC-Block-Digest: sha256:00"), "digest"),
        (make_warc_record(bytes(2 << 20)), "larger"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_does_not_affect_next_record(damaged, complaint):
    error, next_block = read(
        zstandard.compress(damaged) + zstandard.compress(make_warc_record())
    )
    assert complaint in error and next_block == b"hello"


def test_reports_corrupt_and_truncated_frames():
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(
        make_warc_record()
    )
    error, next_block = read(
        valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]) + valid_frame
    )
    assert "checksum" in error and next_block == b"hello"
    for length in range(1, len(valid_frame)):
        first_block, error = read(valid_frame + valid_frame[:length])
        assert first_block == b"hello" and isinstance(error, str)


def test_truncated_file_raises_if_strict_and_yields_error_row_otherwise(
    spark, tmp_path
):
    valid_frame = zstandard.compress(make_warc_record())
    (tmp_path / "cut.warc.zst").write_bytes(valid_frame + valid_frame[:20])
    permissive_df = read_archives(spark, str(tmp_path), strict=False).select(
        "offset", "payload", "error"
    )
    assert_rows_equal(
        permissive_df,
        [(0, b"hello", None), (len(valid_frame), None, "The file ends within a frame")],
    )
    with pytest.raises(PythonException, match=f"cut.warc.zst, byte {len(valid_frame)}"):
        read_archives(spark, str(tmp_path)).collect()
