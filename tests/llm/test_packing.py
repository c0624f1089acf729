"""Tests that sequence packing round-trips the tokenizer's token IDs exactly."""

import os
import random
import statistics
import zlib
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallymill.llm import jobs
from tallymill.llm.packing import (
    attention_cost,
    bin_pack_pieces,
    pack_documents,
    build_training_sequences,
)
from tallymill.llm.tokens import TextEncoder, get_default_vocabulary_path
from tests.llm.corpus import make_documents_df, text
from tests.support import assert_rows_equal

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's  ΟΔΟΣ ́é İ x\x1cy\x00 12.5<|endoftext|>a 😀's",
    "z" * 5000,
]


def encode_token_ids(tokenizer, content):
    return np.array(
        [*tokenizer.encode(content or "", add_special_tokens=False).ids, 1], "<u4"
    )


def count_tokens_per_sequence(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id] and piece.length > 0
        token_counts[piece.sequence_id] += piece.length
    return list(token_counts.values())


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_cached_word_encoding_matches_full_text_tokenization(name, by_word):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    encoder = TextEncoder(tokenizer.to_str())
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(EDGE_CASE_TEXTS[2] + "\t\n\x0b..,,AB", k=60))
            for _ in range(500)
        ),
    ]
    assert encoder.by_word == by_word
    for _ in range(2):
        assert encoder.encode(pa.array(texts)) == [
            encode_token_ids(tokenizer, content)[:-1].tobytes() for content in texts
        ]


def test_packs_entire_sample_corpus_with_minimal_padding(spark, sample_data):
    tokenizer = Tokenizer.from_file(get_default_vocabulary_path())
    docs = spark.read.parquet(f"{sample_data}/documents.parquet").collect()
    tokens_by_doc = {doc.doc_id: encode_token_ids(tokenizer, doc.text) for doc in docs}
    packed_counts = defaultdict(int)
    pieces = jobs.packing_plan(spark, sample_data).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        max(count_tokens_per_sequence(pieces)) == 2048
        and statistics.mean(count_tokens_per_sequence(pieces)) > 0.99 * 2048
    )


def test_bin_packing_balances_attention_cost_better_than_concatenation():
    rng = random.Random(0)
    cost_fn = partial(attention_cost, break_even=512)
    lengths = [min(int(rng.lognormvariate(4.5, 0.9)) + 1, 700) for _ in range(3000)]
    packed_costs = defaultdict(float)
    concat_costs = defaultdict(float)
    position = 0
    for placement in bin_pack_pieces(lengths, 2048, cost_fn, min_cut=1):
        packed_costs[placement.sequence] += cost_fn(placement.length)
    for length in lengths:
        head_length = min(length, 2048 - position % 2048)
        concat_costs[position // 2048] += cost_fn(head_length)
        position += length
        concat_costs[(position - 1) // 2048] += cost_fn(length - head_length)
    assert len(packed_costs) == len(concat_costs)
    assert statistics.stdev(packed_costs.values()) < 0.7 * statistics.stdev(
        concat_costs.values()
    )
    assert max(packed_costs.values()) < max(concat_costs.values())


def test_edge_case_rows_round_trip_through_sequences(spark):
    tokenizer = Tokenizer.from_file(get_default_vocabulary_path())
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (7, "twice"),
        (7, "twice"),
        (8, text(20_000, 1)),
    ]
    pieces_df = pack_documents(
        make_documents_df(spark, rows),
        get_default_vocabulary_path(),
        100,
        pool_bytes=30_000,
    )
    sequences = {
        row.sequence_id: row
        for row in build_training_sequences(pieces_df, 100).collect()
    }
    actual = defaultdict(bytes)
    expected = defaultdict(bytes)
    for piece in (pieces := pieces_df.orderBy("start").collect()):
        actual[piece.doc_id] += sequences[piece.sequence_id].ids[4 * piece.offset :][
            : 4 * piece.length
        ]
    for doc_id, content in rows:
        expected[doc_id] += encode_token_ids(tokenizer, content).tobytes()
    assert actual == expected and max(count_tokens_per_sequence(pieces)) == 100
    assert all(
        len(row.ids) == 400 or sum(row.lengths).bit_count() == 1
        for row in sequences.values()
    )


def test_handles_empty_input(spark):
    assert_rows_equal(
        pack_documents(make_documents_df(spark, []), get_default_vocabulary_path()), []
    )
