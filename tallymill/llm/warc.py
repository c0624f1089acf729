"""Source and sink for Zstandard WARC archives. Tasks read and write whole files in parallel."""

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, struct, unhex

from tallymill.llm.batches import ddl_to_arrow_schema
from tallymill.llm.documents import null_to_empty
from tallymill.llm.warc_frames import (
    ArchiveError,
    Record,
    archive_bytes,
    extract_payload,
    read_records,
    serialize_record,
    build_skippable_frame,
)
from tallymill.operators.joins import skew_join
from tallymill.sources.folders import materialize

RECORD_SCHEMA = (
    "path string, offset bigint, record_id string, record_type string, url string, page_id bigint, "
    "refers_to string, payload_digest string, payload binary, headers map<string, string>, "
    "error string"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 4 << 20


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 256 << 20,
    whole_file_bytes: int = 32 << 20,
) -> DataFrame:
    """Read the archives in a directory, file or glob into one `RECORD_SCHEMA` row per record.

    Validates the version, mandatory headers, length, block digest and frame checksum. A corrupt
    record, or one larger than `max_record_bytes`, fails the job in `strict` mode and otherwise
    produces a row with only `path`, `offset` and `error`. `payload_digest` is the SHA-256 of the
    payload as read; revisit records have no payload and use their declared digest. Empty files and
    directories produce no rows.

    Spark reads files of up to `whole_file_bytes`. Tasks stream larger files through PyArrow, so
    those must be accessible from a PyArrow file system.
    """
    files = spark.read.format("binaryFile").load(path)
    is_small = col("length") <= whole_file_bytes
    small_files = files.filter(is_small).select("path", "content")
    arrow_schema = ddl_to_arrow_schema(RECORD_SCHEMA)

    def iter_sized_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, int]]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open_archive(file_path, content.as_py()) as file:
                    for record in read_records(file, max_record_bytes):
                        if strict and record.error:
                            raise ArchiveError(
                                f"{file_path}, byte {record.offset}: {record.error}"
                            )
                        yield _record_to_row(file_path, record), len(
                            record.block
                        ) + 1024

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunk_by_size(iter_sized_rows(batches), _BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    all_files = small_files.unionByName(
        files.filter(~is_small).select("path"), allowMissingColumns=True
    )
    return all_files.mapInArrow(read_partition, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the record each revisit refers to, or null.

    `records` is scanned twice, so it should be materialized and pruned to the required columns.
    """
    originals = (
        records.filter(col("record_type") != "revisit")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.min(struct(*columns)).alias("original"))
    )
    return skew_join(records, originals, ["refers_to"], "left")


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    file_bytes: int = 16 << 20,
    dictionary_bytes: int = 32 << 10,
    level: int = 3,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to the new directory `path`.

    The payload is the UTF-8 encoded HTML, with no size limit; null is written as empty. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes
    a response record and the rest become revisit records. Each file contains about `file_bytes` of
    records before compression and has its own compression dictionary.

    Null ids sort first, and rows that share the smallest id and payload are all responses. A null
    or empty URL is written as `about:blank`, and spaces and control characters in URLs are
    percent-encoded. Other columns are ignored, and empty input produces no records.
    """
    html = null_to_empty("html")
    payloads = pages.select(
        col("page_id").cast("bigint"),
        "url",
        html.cast("binary").alias("payload"),
        unhex(sha2(html, 256)).alias("digest"),
    )
    duplicates = materialize(
        payloads.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(struct("page_id")).alias("first"), count("*").alias("pages"))
        .filter(col("pages") > 1)
        .drop("pages")
        .hint("rebalance")
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    compress = partial(archive_bytes, dictionary_bytes=dictionary_bytes, level=level)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        records = (
            _build_page_record(page, warc_date)
            for batch in slices
            for page in batch.to_pylist()
        )
        for chunk in _chunk_by_size(
            ((record, len(record)) for record in records), file_bytes
        ):
            # Spark's text writer commits safely on any file system, but appends a newline to each
            # value. Use that byte as the content of a trailing skippable frame.
            yield pa.record_batch(
                {"file": [compress(chunk) + build_skippable_frame(b"\n")[:-1]]}
            )

    files = skew_join(payloads, duplicates, ["digest"], "left").mapInArrow(
        encode_partition, "file binary"
    )
    writer = files.select(col("file").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(path, compression="none", lineSep="\n")


def _chunk_by_size(
    sized_items: Iterator[tuple[object, int]], target_bytes: int
) -> Iterator[list]:
    chunk, chunk_bytes = [], 0
    for item, size in sized_items:
        chunk.append(item)
        if (chunk_bytes := chunk_bytes + size) >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _open_archive(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    file_system, file_path = FileSystem.from_uri(path)
    return file_system.open_input_stream(
        file_path, compression=None, buffer_size=_BATCH_BYTES
    )


def _record_to_row(path: str, record: Record) -> dict:
    row = {"path": path, "offset": record.offset, "error": record.error}
    headers = record.headers
    if record.error:
        return row
    if headers["warc-type"] == "revisit":
        payload = None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
    else:
        payload = extract_payload(headers, record.block)
        digest = hashlib.sha256(payload).hexdigest()
    id_match = re.fullmatch(r"-?[0-9]{1,19}", headers.get("page-id", ""))
    return row | {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "page_id": (
            int(id_match[0])
            if id_match and -(2**63) <= int(id_match[0]) < 2**63
            else None
        ),
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest or None,
        "payload": payload,
        "headers": headers,
    }


def _build_page_record(page: dict, warc_date: str) -> bytes:
    """Serialize a page as a response or revisit record.

    Record ids are derived from the page id and payload, so a revisit can compute its response's id.
    """
    digest = page["digest"].hex()
    original = page["first"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"

    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if is_revisit:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original["page_id"]),
        }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    return serialize_record(
        headers, http_head.encode() + (b"" if is_revisit else page["payload"])
    )
