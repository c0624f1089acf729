"""Encode and decode Zstandard WARC files (ISO 28500 and IIPC "Zstandard Compression for WARC").

A file may start with a skippable frame containing an optionally compressed dictionary. Each record
is then a single Zstandard frame, which allows random access by offset. Other skippable frames may
appear anywhere and are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a data frame, the first of the sixteen skippable frame types, and the
# dictionary frame.
_DATA_FRAME = 0xFD2FB528
_SKIPPABLE_FRAME = 0x184D2A50
_DICTIONARY_FRAME = 0x184D2A5D
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_READ_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is corrupt."""


class Record(NamedTuple):
    """The record at `offset`: its `headers` (with lowercase keys) and `block`, or an `error`."""

    offset: int
    headers: dict[str, str]
    block: bytes = b""
    error: str | None = None


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's length and digest to the headers."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def archive_bytes(records: Sequence[bytes], dictionary_bytes: int, level: int) -> bytes:
    """Compress serialized records into the bytes of an archive file.

    Uses a dictionary trained on record prefixes if there is enough sample data.
    """
    samples = [record[:8192] for record in records[:500]]
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, samples, k=256, d=8, level=level
        )
        dictionary_frame = build_skippable_frame(
            zstandard.compress(dictionary.as_bytes()), _DICTIONARY_FRAME
        )
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    return b"".join([dictionary_frame, *map(compressor.compress, records)])


def build_skippable_frame(content: bytes, magic: int = _SKIPPABLE_FRAME) -> bytes:
    """Wrap `content` in a frame that Zstandard decoders skip."""
    return struct.pack("<II", magic, len(content)) + content


def read_records(file: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Stream records from a file, holding one in memory at a time.

    A corrupt record yields an error record and reading continues. If the next frame boundary cannot
    be found or the dictionary is corrupt, reading stops after a final error record.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        for magic, frame in _read_frames(file, max_record_bytes):
            if magic == _DATA_FRAME:
                try:
                    yield Record(
                        offset,
                        *_parse_record(
                            _decompress_frame(frame, decompressor, max_record_bytes)
                        ),
                    )
                except (ArchiveError, zstandard.ZstdError) as error:
                    yield Record(offset, {}, error=str(error))
            elif magic == _DICTIONARY_FRAME and offset == 0:
                content = frame[8:]
                if content.startswith(zstandard.FRAME_HEADER):
                    content = _decompress_frame(content, decompressor, max_record_bytes)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
            offset += len(frame)
    except (ArchiveError, zstandard.ZstdError) as error:
        yield Record(offset, {}, error=str(error))


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the raw body of an HTTP block, or the entire block for other content types."""
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    return block.partition(_BLANK_LINE)[2] if is_http else block


def _read_frames(file: BinaryIO, max_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Yield (magic, frame) pairs, finding frame ends from block headers without decompressing."""
    frame = bytearray()

    def consume(num_bytes: int) -> int:
        if len(frame) + num_bytes > max_bytes:
            raise ArchiveError(f"A frame is larger than {max_bytes} bytes")
        frame.extend(data := file.read(num_bytes))
        if len(data) < num_bytes:
            raise ArchiveError("The file ends within a frame")
        return int.from_bytes(data[:4], "little")

    while magic_bytes := file.read(4):
        frame[:], magic = magic_bytes, int.from_bytes(magic_bytes, "little")
        if magic & ~0xF == _SKIPPABLE_FRAME:
            consume(consume(4))
        elif magic == _DATA_FRAME:
            has_checksum = consume(1) & 4
            is_last_block = False
            consume(zstandard.frame_header_size(bytes(frame)) - len(frame))
            while not is_last_block:
                block_header = consume(3)
                is_last_block = block_header & 1
                is_rle_block = block_header >> 1 & 3 == 1
                consume(1 if is_rle_block else block_header >> 3)
            consume(4 if has_checksum else 0)
        else:
            raise ArchiveError("No Zstandard frame starts here")
        yield magic, bytes(frame)


def _decompress_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    content = bytearray()
    reader = decompressor.stream_reader(frame)
    while chunk := reader.read(min(16 * len(frame), _READ_BYTES)):
        content += chunk
        if len(content) > max_bytes:
            raise ArchiveError(f"A record is larger than {max_bytes} bytes")
    return bytes(content)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse and validate exactly one record, returning its headers and block."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError("The frame does not start with a WARC version")
    fields = list(map(_HEADER_PATTERN.fullmatch, lines))
    if not all(fields):
        raise ArchiveError("A header line is malformed")
    headers: dict[str, str] = {}
    for field in fields:
        name, value = field[1].lower(), field[2].strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise ArchiveError(f"The header {missing[0]} is missing")
    block = body[: -len(_BLANK_LINE)]
    if (
        not body.endswith(_BLANK_LINE)
        or headers["content-length"].zfill(20) != f"{len(block):020}"
    ):
        raise ArchiveError("The block does not have the declared Content-Length")
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise ArchiveError("The block does not have the declared digest")
    return headers, block


def _digest_matches(declared_digest: str, data: bytes) -> bool:
    """Check `data` against a hex or Base32 digest. Unknown algorithms pass without verification."""
    algorithm, _, expected = declared_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (digest.hex(), base32_digest.rstrip("="))
