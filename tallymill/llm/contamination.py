"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each window of a benchmark item is a set of positional shingles. A document span that contains
enough of them must contain one of the window's rarest shingles (its prefix), so only those are
joined. The shingle's offset in the window determines which span to verify and whether that span
lies within the document.

The benchmark is never collected to the driver. Documents are prefiltered with a fixed-size bitmap
and the remaining candidates go through a regular join, so the benchmark can be any size.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    greatest,
    lit,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from tallymill.llm.batches import (
    map_text_batches,
    find_run_boundaries,
    broadcast_with_code,
)
from tallymill.llm.documents import (
    KEY_TYPE,
    select_keyed_texts,
    null_to_empty,
    exclude_documents,
)
from tallymill.llm.shingles import WordBatch, split_words
from tallymill.operators.joins import skew_join
from tallymill.sources.folders import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
_FILTER_CELLS = 1 << 19
_PROBE_SCHEMA = f"doc {KEY_TYPE}, n_words bigint, shingle bigint, place bigint, lead bigint, around string"


class ShingleFilter(NamedTuple):
    """A single-hash Bloom filter with a 4 MB bitmap (`cells`) and the shingle `sizes` in use."""

    sizes: list[int]
    cells: np.ndarray

    def passing(self, words: WordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size, yield (size, positions, hashes) of shingles that may be in the filter."""
        for size in self.sizes:
            hashes = words.shingles(size).view(np.int64)
            cells = self.cells[(hashes >> 6) & (_FILTER_CELLS - 1)]
            positions = np.flatnonzero((cells >> (hashes & 63)) & 1)
            positions = positions[
                positions + size <= words.bounds[words.text_of(positions) + 1]
            ]
            yield size, positions, hashes[positions]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return the key `doc`, `doc_id`, `n_words`, `n_hit`, `spans` and `item_ids` per document.

    A window is `window_words` consecutive words of a benchmark item (`item_id`, `text`), or the
    whole item if it is shorter. It matches an equally long document span that contains at least
    `min_containment` of its shingles at the same offsets; the default requires an exact match.
    `spans` lists the matches (`start`, `stop`; zero-based word offsets, stop exclusive), `n_hit`
    counts the words they cover, and `item_ids` lists the distinct items with a matching window.

    Null and empty texts have no words, and texts are never truncated. An item with a null ID counts
    toward hits but is not listed. A null `doc_id` is treated as a regular ID, rows are deduplicated
    by ID and text, and other columns are ignored. An empty benchmark produces no hits.
    """
    windows, probes, matches = _search_windows(
        docs, benchmark, window_words, shingle_words, min_containment
    )
    matched_items = skew_join(
        matches.select("doc", "window").distinct(),
        windows.select("window", "item_id").distinct(),
        ["window"],
    )
    item_ids = matched_items.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    word_counts = (
        probes.filter(col("shingle").isNull())
        .groupBy("doc")
        .agg(F.max("n_words").alias("n_words"))
    )
    return (
        word_counts.join(_compute_coverage(matches), "doc", "left")
        .join(item_ids, "doc", "left")
        .select(
            "doc",
            "doc.doc_id",
            "n_words",
            zeroifnull("n_hit").alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, preserving all columns."""
    _, _, matches = _search_windows(
        docs, benchmark, window_words, shingle_words, min_containment
    )
    return exclude_documents(docs, materialize(matches.select("doc").distinct()))


def _search_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: float,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the benchmark windows, document probes and verified matches."""
    if not (0 < shingle_words <= window_words and 0 < min_containment <= 1):
        raise ValueError(
            "A shingle must fit in a window, and the containment must be in (0, 1]."
        )
    texts = select_keyed_texts(docs)
    items = benchmark.select("item_id", null_to_empty("text").alias("text"))
    extract_windows = partial(
        _windows, window_words=window_words, shingle_words=shingle_words
    )
    id_type = dict(items.dtypes)["item_id"]
    schema = f"item_id {id_type}, window string, size int, shingles array<bigint>"
    windows = materialize(map_text_batches(items, extract_windows, schema))
    prefixes = materialize(_select_prefix_shingles(texts, windows, min_containment))

    generate_probes = partial(
        _generate_probes,
        screen=_build_shingle_filter(prefixes),
        window_words=window_words,
        shingle_words=shingle_words,
    )
    probes = materialize(map_text_batches(texts, generate_probes, _PROBE_SCHEMA))
    return windows, probes, _verify_candidates(skew_join(probes, prefixes, ["shingle"]))


def _windows(
    batch: pa.RecordBatch, window_words: int, shingle_words: int
) -> Iterator[list]:
    """Yield each item's sliding windows with their text, shingle `size` and shingle hashes."""
    words = split_words(batch["text"])
    hashes = [words.shingles(size + 1).view(np.int64) for size in range(shingle_words)]
    rows, phrases, sizes, shingles = [], [], [], []
    for row in np.flatnonzero(np.diff(words.bounds)):
        item_start, item_stop = words.bounds[row : row + 2].tolist()
        length = min(window_words, item_stop - item_start)
        size = min(shingle_words, length)
        for start in range(item_start, item_stop - length + 1):
            rows.append(row)
            phrases.append(words.phrase(start, start + length))
            sizes.append(size)
            shingles.append(hashes[size - 1][start : start + length - size + 1])
    yield [batch["item_id"].take(pa.array(rows, pa.int64())), phrases, sizes, shingles]


def _build_shingle_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast a `ShingleFilter`.

    The bits are aggregated in Spark, so the driver collects at most one row per cell.
    """
    cell = shiftright("shingle", 6).bitwiseAND(_FILTER_CELLS - 1).alias("cell")
    bit = expr("shiftleft(1L, int(shingle & 63))")
    cell_masks = shingles.groupBy(cell).agg(bit_or(bit), collect_set("size")).toArrow()
    cells = np.zeros(_FILTER_CELLS, dtype=np.int64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    sizes = cell_masks[2].combine_chunks().flatten().unique().to_pylist()
    return broadcast_with_code(shingles.sparkSession, ShingleFilter(sizes, cells))


def _select_prefix_shingles(
    texts: DataFrame, windows: DataFrame, min_containment: float
) -> DataFrame:
    """Select the shingles with the lowest corpus frequency from each distinct window.

    If a match may be missing `k` shingles, it must contain at least one of any `k + 1`.
    """
    window_shingles = (
        windows.drop("item_id")
        .distinct()
        .select(
            "*",
            F.size("shingles").alias("count"),
            posexplode("shingles").alias("offset", "shingle"),
        )
        .drop("shingles")
    )
    count_shingles = partial(
        _count_shingles, screen=_build_shingle_filter(window_shingles)
    )
    frequencies = (
        map_text_batches(
            texts.select("text"), count_shingles, "shingle bigint, times bigint"
        )
        .groupBy("shingle")
        .agg(F.sum("times").alias("times"))
    )
    by_frequency = Window.partitionBy("window").orderBy(zeroifnull("times"), "offset")
    return (
        skew_join(window_shingles, frequencies, ["shingle"], "left")
        .withColumn("needed", ceil(col("count") * min_containment - 1e-9))
        .withColumn("rarity", row_number().over(by_frequency))
        .filter(col("rarity") <= col("count") - col("needed") + 1)
        .select("shingle", "window", "size", "count", "needed", "offset")
    )


def _count_shingles(batch: pa.RecordBatch, screen: Broadcast) -> Iterator[list]:
    for _, _, hashes in screen.value.passing(split_words(batch["text"])):
        bounds = find_run_boundaries(hashes := np.sort(hashes))
        yield [hashes[bounds[:-1]], np.diff(bounds)]


def _generate_probes(
    batch: pa.RecordBatch, screen: Broadcast, window_words: int, shingle_words: int
) -> Iterator[list]:
    """Yield a word-count row per document and a probe row per shingle that passes the filter.

    `around` holds every word that a window containing the shingle could cover, with `lead` words
    before the shingle. This avoids shuffling the full document.
    """
    words = split_words(batch["text"])
    n_words = np.diff(words.bounds)
    yield [batch["doc"], n_words, *[[None] * len(batch)] * 4]
    for size, positions, hashes in screen.value.passing(words):
        rows = words.text_of(positions)
        context_size = window_words - size if size == shingle_words else 0
        starts = np.maximum(positions - context_size, words.bounds[rows])
        stops = np.minimum(positions + size + context_size, words.bounds[rows + 1])
        contexts = list(map(words.phrase, starts.tolist(), stops.tolist()))
        word_offsets = positions - words.bounds[rows]
        yield [
            batch["doc"].take(rows),
            n_words[rows],
            hashes,
            word_offsets,
            positions - starts,
            contexts,
        ]


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Filter candidates by length and position bounds, then verify them by comparing words."""
    size = col("size")
    length = col("count") + col("size") - 1
    start = col("place") - col("offset")
    in_bounds = candidates.filter((start >= 0) & (start + length <= col("n_words")))
    slice_start = greatest(col("lead") - col("offset") + 1, lit(1)).cast("int")
    span_words = F.slice(split("around", " "), slice_start, length)
    mismatches = zip_with(
        span_words, split("window", " "), lambda word, expected: word != expected
    )

    def count_matches(acc: Column, is_mismatch: Column) -> Column:
        run = when(is_mismatch, 0).otherwise(acc["run"] + 1)
        return struct(
            run.alias("run"), (acc["held"] + (run >= size).cast("int")).alias("held")
        )

    initial = struct(lit(0), lit(0)).cast("struct<run: int, held: int>")
    is_contained = aggregate(mismatches, initial, count_matches)["held"] >= col(
        "needed"
    )
    return in_bounds.filter(is_contained).select(
        "doc", "window", start.alias("start"), (start + length).alias("stop")
    )


def _compute_coverage(matches: DataFrame) -> DataFrame:
    """Return each document's distinct `spans` and the number of words in their union."""
    preceding_spans = (
        Window.partitionBy("doc")
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = col("stop") - greatest("start", F.max("stop").over(preceding_spans))
    return (
        matches.select("doc", "start", "stop")
        .distinct()
        .withColumn("fresh", greatest(newly_covered, lit(0)))
        .groupBy("doc")
        .agg(
            F.sum("fresh").alias("n_hit"),
            sort_array(collect_list(struct("start", "stop"))).alias("spans"),
        )
    )
