"""Encode full texts as token ids using a pretrained `tokenizers` vocabulary file."""

import os
import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import AddedToken, Tokenizer

from tallymill.llm.batches import map_text_batches, broadcast_with_code
from tallymill.llm.documents import null_to_empty

ID_TYPE = "<u4"
ID_BYTES = 4
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 500
_BATCH_BYTES = 4 << 20


class TextEncoder:
    """A tokenizer wrapper that caches token ids per word when the vocabulary is word-level.

    A word-level vocabulary ignores whitespace and case and splits punctuation from letters, which
    is detected with a probe string. The encoder is broadcast, so each worker's cache persists
    across tasks.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        expected_ids = [
            self._model_ids(pretoken)
            for pretoken in ("one", ",", "unwontedly", "..", "two")
        ]
        self.by_word = self._ids(
            " One,\n\tUNwontedly..  two\r\n"
        ).tobytes() == b"".join(expected_ids)
        self.remembered: dict[str, bytes] = {}
        if self.by_word:
            # Words never contain newlines, so a newline token can delimit each word's ids.
            self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as little-endian 32-bit token ids. Texts must not be null."""
        if not self.by_word:
            return [self._ids(text).tobytes() for text in texts.to_pylist()]

        def split_punctuation_and_encode(words: pa.Array) -> pa.Array:
            separated = pc.replace_substring_regex(
                words, "([A-Za-z])([.,]+)$", r"\1 \2"
            )
            return _encode_by_word(separated, self._word_ids)

        return _encode_by_word(texts, split_punctuation_and_encode).to_pylist()

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)

    def _model_ids(self, pretoken: str) -> bytes:
        """Encode a string that needs no normalization or pre-tokenization directly with the model."""
        ids = [token.id for token in self.tokenizer.model.tokenize(pretoken)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word_ids(self, distinct_words: pa.Array) -> pa.Array:
        is_ascii_alpha = pc.ascii_is_alpha(distinct_words)
        words = (
            pc.if_else(is_ascii_alpha, pc.ascii_lower(distinct_words), distinct_words)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        cached_ids = list(map(self.remembered.get, words))
        cache_misses = dict.fromkeys(
            word for word, ids in zip(words, cached_ids) if ids is None
        )
        new_entries = {
            word: self._model_ids(word)
            for word in cache_misses
            if word.isascii() and word.isalpha()
        }
        delimiter_id = self.tokenizer.token_to_id("\n")
        for word_batch in batched(
            [word for word in cache_misses if word not in new_entries], _WORDS_PER_CALL
        ):
            ids = self._ids("\n".join(word_batch) + "\n")
            data = ids.tobytes()
            ends = (np.flatnonzero(ids == delimiter_id) * ID_BYTES).tolist()
            for word, (prev_end, end) in zip(
                word_batch, pairwise([-ID_BYTES, *ends]), strict=True
            ):
                new_entries[word] = data[prev_end + ID_BYTES : end]
        if len(self.remembered) < _MAX_CACHED_WORDS:
            self.remembered.update(
                item
                for item in new_entries.items()
                if len(item[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        return pa.array(
            [
                new_entries[word] if ids is None else ids
                for word, ids in zip(words, cached_ids)
            ],
            pa.binary(),
        )


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct word once, then concatenate the token ids for each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


def get_default_vocabulary_path() -> str:
    """Return the path of the word-level BPE vocabulary under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize(docs: DataFrame, vocabulary_file: str, end_id: int) -> DataFrame:
    """Return each row's `doc_id` and `ids`: its full text's 32-bit token ids followed by `end_id`.

    Null text is treated as empty. The vocabulary file only needs to exist on the driver.
    """
    encoder = TextEncoder(Path(vocabulary_file).read_text(encoding="utf-8"))
    encode_fn = partial(
        _encode_batch,
        encoder=broadcast_with_code(docs.sparkSession, encoder),
        end_id=end_id,
    )
    texts = docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    return map_text_batches(
        texts, encode_fn, "doc_id bigint, ids binary", size=_BATCH_BYTES
    )


def _encode_batch(
    batch: pa.RecordBatch, encoder: Broadcast, end_id: int
) -> Iterator[list]:
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")
    yield [
        batch["doc_id"],
        [ids + end_id_bytes for ids in encoder.value.encode(batch["text"])],
    ]
