"""Hash the words and word shingles in a batch of texts, operating on their UTF-8 bytes.

Word splitting matches `documents.extract_words`.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallymill.llm.batches import (
    CHUNK_BYTES,
    concat_ranges,
    find_run_boundaries,
    split_by_weight,
)

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    c if c > 127 or chr(c).isalnum() else _SPACE for c in range(256)
).lower()
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class WordBatch(NamedTuple):
    """Concatenated words of a batch of texts. Text `i` spans words `bounds[i]:bounds[i + 1]`."""

    folded: bytes
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def shingles(self, size: int) -> np.ndarray:
        """Hash every sliding window of `size` words, including those that cross text boundaries."""
        num_shingles = max(len(self.hashes) - size + 1, 0)
        shingle_hashes = np.zeros(num_shingles, dtype=np.uint64)
        for offset in range(size):
            shingle_hashes *= np.uint64(_STEP)
            shingle_hashes += self.hashes[offset : offset + num_shingles]
        return _mix_bits(shingle_hashes)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_idx, side="right") - 1

    def phrase(self, start: int, stop: int) -> bytes:
        """Join words `start:stop` with single spaces. The range must not be empty."""
        return b" ".join(self.folded[self.starts[start] : self.stops[stop - 1]].split())


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into normalized, hashed words. Texts must not be null."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    normalized = b" ".join([b"", *encoded, b" " * 8]).translate(_NORMALIZATION_TABLE)
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_bounds[::2].copy()
    stops = word_bounds[1::2]
    text_bounds = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
    )
    return WordBatch(
        normalized,
        starts,
        stops,
        _hash_slices(normalized, starts, stops - starts),
        text_bounds,
    )


def iter_shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield sorted, distinct shingle hashes per text. A text under `size` words is one shingle."""
    for chunk_start, chunk_stop in split_by_weight(
        pc.binary_length(texts).to_numpy() + 1, CHUNK_BYTES
    ):
        words = split_words(texts[chunk_start:chunk_stop])
        hashes = words.shingles(size)
        for row, (start, stop) in enumerate(
            pairwise(words.bounds.tolist()), chunk_start
        ):
            if stop - start >= size:
                sorted_hashes = np.sort(hashes[start : stop - size + 1])
                yield sorted_hashes[find_run_boundaries(sorted_hashes)[:-1]]
            else:
                full_text = (
                    words.phrase(start, stop) if stop > start else texts[row].as_py()
                )
                yield np.array([xxh3_64_intdigest(full_text)], dtype=np.uint64)


def _hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash slices in 8-byte blocks, so that most words need only one read."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = _mix_bits(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_idx = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_idx] - 1) // 8
    slice_idx = np.repeat(long_idx, extra_block_counts)
    offsets = 8 * concat_ranges(1, extra_block_counts)
    blocks = (
        uint64_view[starts[slice_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slice_idx] - offsets, 8)]
    )
    np.add.at(
        hashes,
        slice_idx,
        _mix_bits(blocks + offsets.astype(np.uint64) * np.uint64(_STEP)),
    )
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))
