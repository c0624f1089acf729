"""Pack tokenized documents into full training sequences with balanced compute cost.

With attention masked to each document, a sequence's cost is a term linear in its token count plus
the sum of its squared piece lengths. Pieces are assigned, longest first, to the lowest-cost
sequence with enough capacity, so that no accelerator has to wait for a straggler batch.

Spark hash-partitions the pieces into pools of bounded size, and each pool is packed independently.
"""

import heapq
import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.batches import ddl_to_arrow_schema
from tallymill.llm.documents import null_to_empty
from tallymill.llm.tokens import ID_BYTES, tokenize
from tallymill.operators.rows import repartition_for_fanout

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, cost double"
)
_SEQUENCES_PER_POOL = 1 << 24


class Placement(NamedTuple):
    """Assignment of `length` tokens of `piece`, from index `skipped`, to `offset` in `sequence`."""

    sequence: int
    offset: int
    piece: int
    skipped: int
    length: int


def attention_cost(length: int, break_even: int) -> float:
    """Return a piece's cost in tokens. At `break_even` tokens, attention is half of the cost."""
    return length + length * length / break_even


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    break_even: int = 4096,
    min_cut: int = 16,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Split documents into pieces and assign each to a sequence of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `ids`
    (little-endian 32-bit integers), `doc_tokens`, `sequence_id` (unique, not consecutive), `offset`
    and `cost`. Documents are split every `capacity` tokens. A piece is split further only if it
    fits in no sequence, in which case gaps under `min_cut` tokens are left as padding. Each pool
    contains about `pool_bytes` of text.

    All rows are packed, including duplicates and rows with a null id. Null or empty text becomes
    the single token `end_id`, and very long texts span multiple pools. Ties in length are broken by
    id, other columns are ignored, and empty input returns an empty result.
    """
    total_bytes = (
        docs.agg(F.sum(octet_length(null_to_empty("text")) + ID_BYTES)).first()[0] or 1
    )
    num_tokens = (octet_length("ids") / ID_BYTES).cast("int")
    starts = explode(F.sequence(lit(0), num_tokens - 1, lit(capacity))).alias("start")
    pieces = (
        tokenize(docs, vocabulary_file, end_id)
        .select("*", num_tokens.alias("doc_tokens"), starts)
        .withColumn(
            "ids",
            col("ids").substr(col("start") * ID_BYTES + 1, lit(capacity * ID_BYTES)),
        )
        .withColumn(
            "pool",
            pmod(
                xxhash64("doc_id", "start", "ids"), math.ceil(total_bytes / pool_bytes)
            ),
        )
    )
    cost_fn = partial(attention_cost, break_even=break_even)
    arrow_schema = ddl_to_arrow_schema(_PIECE_SCHEMA)

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = [
            (name, "ascending") for name in ("doc_id", "start", "ids", "doc_tokens")
        ]
        rows = pool.sort_by(sort_keys).to_pylist()
        lengths = [len(row["ids"]) // ID_BYTES for row in rows]
        placements = sorted(bin_pack_pieces(lengths, capacity, cost_fn, min_cut))
        return pa.Table.from_pylist(
            [_build_piece_row(rows[p.piece], p, cost_fn) for p in placements],
            arrow_schema,
        )

    return (
        repartition_for_fanout(pieces, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECE_SCHEMA)
    )


def build_training_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces by `sequence_id` into token `ids`, piece `lengths` and total `cost`.

    The ids are padded to `capacity` unless the token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"),
        F.sum("length").alias("tokens"),
        F.sum("cost").alias("cost"),
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        ids, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        when(bit_count("tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        col("parts.length").alias("lengths"),
        "cost",
    )


def bin_pack_pieces(
    lengths: Sequence[int], capacity: int, cost_fn: Callable[[int], float], min_cut: int
) -> list[Placement]:
    """Pack pieces of 1 to `capacity` tokens into a near-minimal number of sequences."""
    num_sequences = math.ceil(sum(lengths) / capacity)
    token_counts = [0] * num_sequences
    costs = [0.0] * num_sequences
    placements = []
    # Sequences that can fit the current piece are queued by cost, and the rest by token count.
    cost_heap = []
    size_heap = [(0, sequence) for sequence in range(num_sequences)]

    def place_piece(sequence: int, piece: int, piece_offset: int, length: int) -> None:
        placements.append(
            Placement(sequence, token_counts[sequence], piece, piece_offset, length)
        )
        token_counts[sequence] += length
        costs[sequence] += cost_fn(length)
        heapq.heappush(size_heap, (token_counts[sequence], sequence))

    unplaced = []
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        while size_heap and size_heap[0][0] + lengths[piece] <= capacity:
            sequence = heapq.heappop(size_heap)[1]
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        if cost_heap:
            place_piece(heapq.heappop(cost_heap)[1], piece, 0, lengths[piece])
        else:
            unplaced.append(piece)

    size_heap[:] = sorted(zip(token_counts, range(num_sequences)))
    for piece in unplaced:
        piece_offset = 0
        while remaining := lengths[piece] - piece_offset:
            if capacity - size_heap[0][0] < min(remaining, min_cut):
                heapq.heappush(size_heap, (0, len(token_counts)))
                token_counts.append(0)
                costs.append(0.0)
            used, sequence = heapq.heappop(size_heap)
            place_piece(
                sequence, piece, piece_offset, length := min(remaining, capacity - used)
            )
            piece_offset += length
    return placements


def _build_piece_row(
    row: dict, placement: Placement, cost_fn: Callable[[int], float]
) -> dict:
    return row | {
        "start": row["start"] + placement.skipped,
        "length": placement.length,
        "ids": row["ids"][
            placement.skipped
            * ID_BYTES : (placement.skipped + placement.length)
            * ID_BYTES
        ],
        "sequence_id": row["pool"] * _SEQUENCES_PER_POOL + placement.sequence,
        "offset": placement.offset,
        "cost": cost_fn(placement.length),
    }
