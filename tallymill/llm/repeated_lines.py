"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Near duplicates are found with the segment-partition join of Li, Deng, Wang and Feng, "Pass-Join"
(2011). Each line is split into `max_edits + 1` segments, so any line within that edit distance
contains one segment unchanged, near its original position. Segments are indexed by length and
number, and each line probes the index with the few substrings that could be a segment of a line of
similar length.

Candidate generation shuffles only hashes. A line's text is fetched only if it shares a segment with
another line.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline_outer,
    least,
    left,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tallymill.functions.arrays import evaluate_once
from tallymill.llm.alignment import edit_distance
from tallymill.llm.batches import (
    CHUNK_BYTES,
    iter_pairs_within_groups,
    map_groups,
    map_text_batches,
    find_run_boundaries,
    split_by_weight,
)
from tallymill.llm.documents import (
    KEY_TYPE,
    select_keyed_rows,
    deduplicate_documents,
    remove_lines,
)
from tallymill.operators.joins import skew_join, add_group_aggregates
from tallymill.sources.folders import materialize

_POSITION_TYPE = f"struct<doc: {KEY_TYPE}, number: int>"
_PAIR_BATCH_SIZE = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SINGLE, _RECURRING, _SALTED = range(3)


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, tile_lines: int = 1024
) -> DataFrame:
    """Return each input `row`, its `text` without duplicate lines, and the `removed` line numbers.

    Lines are split on line feeds, numbered from 0 and ordered by `doc_id`, then line number. A
    non-blank line of any length is removed if it equals an earlier line. A line of at least
    `min_length` code points is also removed if an earlier such line, kept or not, is within
    `max_edits` insertions, deletions and substitutions. Shorter blank lines are kept as paragraph
    separators. The result is exact; `tile_lines` only controls task size.

    Null and empty texts are unchanged, and texts and lines are never truncated. Null ids sort
    first. Rows with the same id and text count as one document and all get the same result. Other
    columns pass through in `row`, and empty input returns an empty result.
    """
    if not 0 <= max_edits < min_length:
        raise ValueError("A line must be longer than the number of edits.")
    rows = select_keyed_rows(docs)
    meets_min_length = F.length(left("line", lit(min_length))) == min_length
    lines = _lines(rows).filter(meets_min_length | col("line").rlike(r"\S"))
    occurrences = materialize(lines.select("place", "hash", "check"))
    first_occurrences = materialize(
        occurrences.groupBy("hash", "check").agg(
            F.min("place").alias("first"), (count("*") > 1).alias("recurs")
        )
    )
    shared_segments = materialize(
        _find_shared_segments(lines.filter(meets_min_length), max_edits, min_length)
    )
    tile_rows = _assign_lines_to_tiles(
        shared_segments, first_occurrences, rows, tile_lines
    )
    verify = partial(_find_near_duplicate_lines, max_edits=max_edits)
    near_duplicates = map_groups(
        tile_rows, "tile", ["place"], verify, f"place {_POSITION_TYPE}"
    )
    exact_duplicates = skew_join(
        occurrences, first_occurrences.filter("recurs"), ["hash", "check"]
    )
    removals = (
        exact_duplicates.filter(col("place") != col("first"))
        .select("place")
        .unionByName(near_duplicates)
        .groupBy("place.doc")
        .agg(sort_array(collect_set("place.number")).alias("removed"))
    )
    return rows.join(removals, "doc", "left").select(
        "row",
        remove_lines(_get_text_without_pruning(), col("removed")).alias("text"),
        coalesce("removed", array()).alias("removed"),
    )


def _get_text_without_pruning() -> Column:
    """Return `row.text` without triggering Spark's nested column pruning.

    Fetching and removing lines then require the same columns, so they reuse a single shuffle of the
    corpus.
    """
    return evaluate_once(col("row"), lambda row: row["text"])


def _lines(rows: DataFrame) -> DataFrame:
    """Return each `line` with its position (`place`) and 128-bit fingerprint (`hash`, `check`)."""
    numbered_lines = posexplode(split("row.text", "\n")).alias("number", "line")
    return rows.select("doc", numbered_lines).select(
        struct("doc", "number").alias("place"),
        "line",
        xxhash64("line").alias("hash"),
        xxhash64(lit(1), "line").alias("check"),
    )


def _get_segment_ranges(
    length: int, max_edits: int, min_length: int
) -> set[tuple[int, int, int]]:
    """Return (start, stop, index) for a line's segments and its probes for those of shorter lines.

    There is one index per segment length and number. Lengths are truncated to four significant bits
    and the last segment is anchored at the end of the line, so lines of similar length share
    indexes and need few probes. At least one matching segment has no more edits on either side than
    there are segments on that side, which bounds its shift.
    """
    probes = set()
    for length_diff in range(min(max_edits, length - min_length) + 1):
        size = (length - length_diff) // (max_edits + 1)
        size -= size % (1 << max(size.bit_length() - 4, 0))
        base_index = size * (max_edits + 1)
        probes.add((length - size, length, base_index + max_edits))
        for num_before in range(max_edits):
            num_after = max_edits - num_before
            min_shift = max(-num_before, length_diff - num_after)
            max_shift = min(num_before, length_diff + num_after)
            for shift in range(min_shift, max_shift + 1):
                probes.add(
                    (
                        num_before * size + shift,
                        (num_before + 1) * size + shift,
                        base_index + num_before,
                    )
                )
    return probes


def _find_shared_segments(
    lines: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return (`segment`, line `hash`) for indexed substrings shared by multiple distinct lines.

    A segment that repeats within a batch is already known to be shared. All but one of its rows are
    salted to avoid skew, so a hot segment sends at most one row per batch to any single task.
    """

    def generate_probes(batch: pa.RecordBatch) -> Iterator[list]:
        get_ranges = cache(
            partial(_get_segment_ranges, max_edits=max_edits, min_length=min_length)
        )
        hashes, row_idx = np.unique(batch["hash"].to_numpy(), return_index=True)
        segments, probe_counts = [], []
        for line in batch["line"].take(row_idx).to_pylist():
            probes = get_ranges(len(line))
            segments += [
                xxh3_64_intdigest(line[start:stop], index)
                for start, stop, index in probes
            ]
            probe_counts.append(len(probes))
        segments = np.array(segments, np.uint64).view(np.int64)
        _, first_idx, frequencies = np.unique(
            segments, return_index=True, return_counts=True
        )
        roles = np.full(len(segments), _SALTED, dtype=np.int8)
        roles[first_idx] = np.where(frequencies > 1, _RECURRING, _SINGLE)
        yield [segments, np.repeat(hashes, probe_counts), roles]

    schema = "segment bigint, hash bigint, role tinyint"
    probes = map_text_batches(
        lines.select("hash", "line"), generate_probes, schema, "line"
    )
    is_salted = col("role") == _SALTED
    partition_key = when(is_salted, xxhash64("segment", "hash")).otherwise(
        col("segment")
    )
    window = Window.partitionBy(partition_key)
    has_multiple_lines = F.min("hash").over(window) != F.max("hash").over(window)
    flagged = probes.repartition(partition_key).withColumn(
        "shared", has_multiple_lines | (F.max("role").over(window) > _SINGLE)
    )
    return flagged.filter("shared").select("segment", "hash").distinct()


def _assign_lines_to_tiles(
    shared_segments: DataFrame,
    first_occurrences: DataFrame,
    rows: DataFrame,
    tile_lines: int,
) -> DataFrame:
    """Return each distinct `line` and its first position (`place`), once per comparison `tile`.

    Lines sharing a segment form one tile. Large groups are sliced, with a tile per pair of slices.
    """
    sliced = add_group_aggregates(
        shared_segments, ["segment"], slices=ceil(count("*") / tile_lines)
    )
    slice_id = pmod("hash", "slices")
    tile = xxhash64("segment", least(slice_id, "other"), greatest(slice_id, "other"))
    lines_to_fetch = (
        sliced.withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .groupBy("hash")
        .agg(collect_list(tile).alias("tiles"))
        .join(first_occurrences, "hash")
        .groupBy("first.doc")
        .agg(collect_list(struct("first.number", "tiles")).alias("wanted"))
    )

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda entry: entry.withField("line", get(lines, entry["number"]))
        )

    return (
        deduplicate_documents(rows.join(lines_to_fetch, "doc"))
        .select(
            "doc",
            inline_outer(
                evaluate_once(
                    split(_get_text_without_pruning(), "\n"), attach_line_text
                )
            ),
        )
        .select(
            struct("doc", "number").alias("place"),
            "line",
            explode("tiles").alias("tile"),
        )
    )


def _find_near_duplicate_lines(batch: pa.RecordBatch, max_edits: int) -> Iterator[list]:
    """Yield the positions of lines within `max_edits` of an earlier line in the same tile."""
    lines = batch["line"].to_pylist()
    lengths = np.array([len(line) for line in lines])
    parities = np.concatenate(
        [
            _compute_parity_masks(lines[start:stop])
            for start, stop in split_by_weight(lengths, CHUNK_BYTES)
        ],
        axis=1,
    )
    is_duplicate = np.zeros(len(batch), dtype=bool)
    for later, earlier in iter_pairs_within_groups(
        batch["tile"].to_numpy(), _PAIR_BATCH_SIZE
    ):
        is_candidate = np.abs(lengths[later] - lengths[earlier]) <= max_edits
        for masks, bits_per_edit in zip(parities, (2, 4)):
            is_candidate &= (
                np.bitwise_count(masks[later] ^ masks[earlier])
                <= bits_per_edit * max_edits
            )
        later, earlier = later[is_candidate], earlier[is_candidate]
        for start, stop in pairwise(find_run_boundaries(later).tolist()):
            line = lines[later[start]]
            distances = (
                edit_distance(line, lines[row], max_edits)
                for row in earlier[start:stop]
            )
            is_duplicate[later[start]] = any(distances)
    yield [batch["place"].filter(is_duplicate)]


def _compute_parity_masks(lines: list[str]) -> np.ndarray:
    """Compute two bitmasks per line, marking the character and bigram hash buckets with odd counts.

    One edit changes at most two character counts and four bigram counts, which prunes most pairs.
    """
    code_points = np.frombuffer(
        "\n".join(["", *lines, ""]).encode("utf-32-le"), dtype="<u4"
    )
    char_hashes = code_points[:-1] * _HASH_MULTIPLIER
    buckets = (
        np.array([char_hashes, (char_hashes ^ code_points[1:]) * _HASH_MULTIPLIER])
        >> 26
    )
    starts = np.cumsum([0, *(len(line) + 1 for line in lines[:-1])])
    return np.bitwise_xor.reduceat(np.uint64(1) << buckets, starts, axis=1)
