"""Extract the main text of web pages by diffing each page against its nearest neighbour.

Pages on the same host with adjacent paths in sort order usually share a template. Their lines are
aligned by longest common subsequence, and the shared lines are removed. A pairwise diff cannot
catch everything, so explicit markup takes precedence: a rotating advert is removed even though it
is not shared, and an article paragraph is kept even though it is.

Only line hashes are paired and aligned. The sort is range-partitioned, so a host's pages never have
to fit in one partition.
"""

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, max_by, regexp_extract, size, struct
from xxhash import xxh3_64_intdigest, xxh3_128_digest, xxh32_intdigest

from tallymill.llm.alignment import longest_common_subsequence
from tallymill.llm.batches import map_text_batches
from tallymill.llm.documents import null_to_empty, remove_lines
from tallymill.llm.html_blocks import (
    BARE,
    FRAME,
    PARAGRAPH,
    PROSE,
    Line,
    extract_text_lines,
)
from tallymill.operators.joins import skew_join
from tallymill.operators.ordered import add_previous_row_keys
from tallymill.sources.folders import materialize

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]+)([^#]*)"
# A page outline is an array with one such record per line.
_LINE_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("ends", "<u2", 2),
        ("length", "<u4"),
        ("standing", "u1"),
        ("is_headline", "?"),
        ("boxes", "<u4", 2),
        ("reach", "<u4", 2),
        ("joint", "<u4"),
    ]
)
_AFFIX_LENGTH = 24


def extract_main_text(pages_df: DataFrame, use_markup: bool = True) -> DataFrame:
    """Map (`page_id`, `url`, `html`) rows to (`page_id`, `url`, `text`), with one block per line.

    Each page is diffed against the previous or next page on its host in path order, whichever has
    the longer common path prefix; ties go to the previous page. Duplicates of the same article are
    skipped. If `use_markup` is false, only the diff is used.

    Null or empty HTML gives empty text, and pages are never truncated. A page with no neighbour,
    e.g. with a null URL or no host, is filtered by markup alone. Null ids and duplicate rows are
    allowed: each input row produces one output row. Other columns are ignored, and empty input
    gives an empty result.
    """
    parsed_df = pages_df.select(
        col("page_id").cast("bigint"),
        "url",
        lower(regexp_extract(null_to_empty("url"), _URL_PATTERN, 1)).alias("host"),
        regexp_extract(null_to_empty("url"), _URL_PATTERN, 2).alias("path"),
        null_to_empty("html").alias("html"),
    )
    extract_outlines = partial(_extract_outlines, use_markup=use_markup)
    schema = "host string, path string, outline binary"
    outlines_df = map_text_batches(
        parsed_df.filter(col("host") != ""), extract_outlines, schema, "html"
    )
    # Deduplicate identical outlines per host so each is paired only once, at its first path.
    distinct_df = outlines_df.groupBy("host", "outline").agg(
        F.min("path").alias("path")
    )
    pairs_df = add_previous_row_keys(distinct_df, ["host", "path", "outline"]).filter(
        col("previous.host") == col("host")
    )
    schema = "layout binary, nearness int, is_earlier boolean, deleted array<int>"
    deletions_df = materialize(
        map_text_batches(pairs_df, _diff_page_pairs, schema, "outline")
        .groupBy("layout")
        .agg(max_by("deleted", struct("nearness", "is_earlier")).alias("deleted"))
        .filter(size("deleted") > 0)
        .hint("rebalance")
    )
    schema = "page_id bigint, url string, layout binary, text string"
    texts_df = map_text_batches(
        parsed_df, partial(_extract_texts, use_markup=use_markup), schema, "html"
    )
    return skew_join(texts_df, deletions_df, ["layout"], "left").select(
        "page_id", "url", remove_lines(col("text"), col("deleted")).alias("text")
    )


def _parse_pages(
    batch: pa.RecordBatch, use_markup: bool
) -> Iterator[tuple[bytes, str]]:
    """Yield each page's outline and its text, omitting markup-flagged boilerplate from the text."""
    for html in batch["html"].to_pylist():
        lines = [
            line if use_markup else Line(line.text, BARE)
            for line in extract_text_lines(html)
        ]
        outline = [
            (xxh3_64_intdigest(text), _hash_affixes(text), len(text), *rest)
            for text, *rest in lines
        ]
        content = "\n".join(line.text for line in lines if line.standing != FRAME)
        yield np.array(outline, _LINE_DTYPE).tobytes(), content


def _hash_affixes(text: str) -> list[int]:
    return [
        xxh32_intdigest(affix) >> 16
        for affix in (text[:_AFFIX_LENGTH], text[-_AFFIX_LENGTH:])
    ]


def _hash_layout(host: str, outline: bytes) -> bytes:
    return xxh3_128_digest(outline, xxh3_64_intdigest(host))


def _extract_outlines(batch: pa.RecordBatch, use_markup: bool) -> Iterator[list]:
    yield [
        batch["host"],
        batch["path"],
        [outline for outline, _ in _parse_pages(batch, use_markup)],
    ]


def _extract_texts(batch: pa.RecordBatch, use_markup: bool) -> Iterator[list]:
    outlines, texts = zip(*_parse_pages(batch, use_markup))
    layout_hashes = list(map(_hash_layout, batch["host"].to_pylist(), outlines))
    yield [batch["page_id"], batch["url"], layout_hashes, list(texts)]


def _diff_page_pairs(batch: pa.RecordBatch) -> Iterator[list]:
    """Yield the lines to delete from both pages of each pair, as indices into each page's text."""
    deletions = []
    for current_page in batch.to_pylist():
        pair = (current_page["previous"], current_page)
        outlines = [np.frombuffer(page["outline"], _LINE_DTYPE) for page in pair]
        alignment = longest_common_subsequence(
            *(outline["hash"].tolist() for outline in outlines)
        )
        shared_masks = [np.zeros(len(outline), dtype=bool) for outline in outlines]
        for previous_index, current_index in alignment:
            shared_masks[0][previous_index] = shared_masks[1][current_index] = True
        if _is_same_article(outlines, shared_masks):
            continue
        prefix_length = len(commonprefix([page["path"] for page in pair]))
        for page, outline, is_shared in zip(pair, outlines, shared_masks):
            is_template = _find_template_lines(outline, is_shared)[
                outline["standing"] != FRAME
            ]
            layout_hash = _hash_layout(page["host"], page["outline"])
            deletions.append(
                (
                    layout_hash,
                    prefix_length,
                    page is current_page,
                    np.flatnonzero(is_template).tolist(),
                )
            )
    if deletions:
        yield [list(column) for column in zip(*deletions)]


def _find_template_lines(outline: np.ndarray, is_shared: np.ndarray) -> np.ndarray:
    """Return a mask of template lines, based on the shared lines and where the unique text is.

    The article consists of the named container with the most unique text, the rest of its series,
    and whatever follows the headline in an element enclosing both. Its paragraphs are kept, except
    for shared ones in a secondary container that is mostly shared. Lines outside the article, such
    as comments and teasers, are removed even if they are not shared.
    """
    line_classes = outline["standing"]
    containers = outline["boxes"]
    is_template = is_shared & (line_classes != PROSE)
    is_unique = ~is_shared & (line_classes != FRAME)
    container_ids, container_indices = np.unique(containers[:, 0], return_inverse=True)
    main_id = container_ids[
        np.bincount(container_indices, is_unique * outline["length"]).argmax()
    ]
    in_main = (containers == main_id).any(axis=1)
    if not main_id or in_main.all():
        return is_template
    series_ranges = outline["reach"][in_main]
    line_indices = np.arange(len(outline))
    in_article = (line_indices >= series_ranges.min()) & (
        line_indices <= series_ranges.max()
    )
    last = line_indices[in_main][-1]
    for first in np.flatnonzero((is_unique & outline["is_headline"])[: last + 1])[-1:]:
        in_article[first : _find_enclosing_end(outline["joint"], first, last) + 1] = (
            True
        )
    unique_length, shared_length = (
        np.bincount(container_indices, mask * outline["length"])[container_indices]
        for mask in (is_unique & ~outline["is_headline"], is_template)
    )
    in_content_container = (containers[:, 0] == main_id) | (
        unique_length > shared_length
    )
    return (
        is_template & ~(in_content_container & (line_classes == PARAGRAPH))
    ) | ~in_article


def _find_enclosing_end(common_levels: np.ndarray, first: int, last: int) -> int:
    """Return the index of the last line in the lowest common ancestor of two lines.

    Fall back to `last` if that ancestor does not separate them from the rest of the page, i.e. it
    is the body, or it wraps every line and starts before `first`.
    """
    level = common_levels[first + 1 : last + 1].min() if first < last else 0
    boundaries = np.flatnonzero(common_levels[1:] < level)
    if not level or (first and not len(boundaries)):
        return last
    return boundaries[boundaries >= last].min(initial=len(common_levels) - 1)


def _is_same_article(
    outlines: list[np.ndarray], shared_masks: list[np.ndarray]
) -> bool:
    """Check whether two pages are near-duplicates, so that diffing would remove the article too.

    This is the case if either page has almost no unique text, or if most of its unique lines are
    lightly edited lines of the other page that keep the same prefix or suffix.
    """
    unique_lines = [
        lines[~is_shared & (lines["standing"] != FRAME)]
        for lines, is_shared in zip(outlines, shared_masks)
    ]
    for outline, is_shared, lines, other_lines in zip(
        outlines, shared_masks, unique_lines, reversed(unique_lines)
    ):
        shared_lengths = outline["length"][is_shared & (outline["standing"] != FRAME)]
        if len(shared_lengths):
            is_edited = np.isin(lines["ends"], other_lines["ends"]).any(axis=1)
            if lines["length"][~is_edited].sum() < shared_lengths.max() / 2:
                return True
    return not all(map(len, outlines))
