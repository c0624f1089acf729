"""Detect license text in documents by diagonal voting, using only built-in Spark functions.

Each word n-gram shared by a document and a template votes for a diagonal: its position in the
document minus its position in the template. A verbatim copy puts all its votes on one diagonal.
Each inserted or deleted word shifts later votes to an adjacent diagonal, so nearby ones are merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.documents import select_keyed_texts, null_to_empty, extract_words
from tallymill.llm.license_texts import TEMPLATES

# Larger template sets get no broadcast hint, leaving the join strategy to Spark.
_BROADCAST_TEMPLATE_BYTES = 2 << 20


def create_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Build a DataFrame from literal (label, text) pairs, using their index as `template_id`."""
    rows = [
        struct(lit(n), lit(label), lit(text))
        for n, (label, text) in enumerate(templates)
    ]
    return (
        spark.range(0, 1, 1, 1)
        .select(inline(array(*rows)))
        .toDF("template_id", "label", "text")
    )


def find_licenses(
    docs_df: DataFrame,
    templates_df: DataFrame,
    ngram_size: int = 3,
    max_diagonal_gap: int = 4,
    min_score: float = 0.75,
    min_fuzzy_words: int = 12,
) -> DataFrame:
    """Return `doc_id`, `n_words` and `matches` (sorted by position) for each document.

    `templates_df` has a unique `template_id`, a `label` and a `text` of at least `ngram_size`
    words. A match has `start` and `stop` (zero-based word offsets, stop exclusive), `template_id`,
    `label`, `exact` and `score`: the number of template words covered, divided by the length of the
    template or span, whichever is longer. Every verbatim occurrence is a match. Diagonals up to
    `max_diagonal_gap` apart merge into fuzzy matches, which must meet `min_score` and
    `min_fuzzy_words` and are suppressed by a higher-scoring match of the same words.

    Null and empty texts have no words and no matches, and texts are never truncated. Null ids are
    treated like any other id, rows with the same id and text are deduplicated, other columns are
    ignored, and empty input gives an empty result.
    """
    doc_ngrams_df = _explode_ngrams(select_keyed_texts(docs_df), ngram_size)
    template_ngrams_df = _index_template_ngrams(templates_df, ngram_size)
    join_conditions = [
        doc_ngrams_df[name] == template_ngrams_df[name]
        for name in ("gram", *_get_word_column_names(ngram_size))
    ]
    # Keep each document's first row even if unmatched, so the same scan provides its word count.
    votes_df = (
        doc_ngrams_df.join(template_ngrams_df, join_conditions, "left")
        .filter(col("template_id").isNotNull() | (zeroifnull("place") == 0))
        .select("doc", "n_words", "place", "template_id", "label", "length", "offset")
    )
    spans_df = _merge_diagonals(
        _group_votes_by_diagonal(votes_df, ngram_size), ngram_size, max_diagonal_gap
    )
    score = col("covered") / greatest("length", col("stop") - col("start"))
    is_match = col("exact") | (
        (score >= min_score) & (col("covered") >= min_fuzzy_words)
    )
    match = struct(
        "start", "stop", "template_id", "label", "exact", score.alias("score")
    )
    matches_df = spans_df.groupBy("doc", "n_words").agg(
        collect_list(when(is_match, match)).alias("all")
    )
    return matches_df.select(
        "doc.doc_id",
        col("n_words").cast("bigint"),
        sort_array(_suppress_overlapping_matches(col("all"))).alias("matches"),
    )


def _get_word_column_names(ngram_size: int) -> list[str]:
    return [f"word_{offset}" for offset in range(ngram_size)]


def _explode_ngrams(texts_df: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per word of `text` with the n-gram starting there, or one row if no words."""
    word_cols = _get_word_column_names(ngram_size)
    words_df = texts_df.withColumn("words", extract_words(col("text"))).drop("text")
    words_df = words_df.select(
        "*", posexplode_outer("words").alias("place", word_cols[0])
    )
    next_words = {
        name: get("words", col("place") + n) for n, name in enumerate(word_cols) if n
    }
    words_df = words_df.withColumns({**next_words, "n_words": size("words")})
    return words_df.withColumn("gram", xxhash64(*word_cols)).drop("words")


def _index_template_ngrams(templates_df: DataFrame, ngram_size: int) -> DataFrame:
    """Return each template n-gram with its `offset` and the template's `length`."""
    texts_df = templates_df.select(
        "template_id", "label", null_to_empty("text").alias("text")
    )
    min_words, total_bytes = texts_df.agg(
        F.min(size(extract_words(col("text")))), zeroifnull(F.sum(octet_length("text")))
    ).first()
    if min_words is not None and min_words < ngram_size:
        raise ValueError(
            f"A template has {min_words} words, and each needs {ngram_size}."
        )
    ngrams_df = (
        _explode_ngrams(texts_df, ngram_size)
        .withColumnsRenamed({"place": "offset", "n_words": "length"})
        .filter(col("offset") + ngram_size <= col("length"))
    )
    return (
        broadcast(ngrams_df) if total_bytes <= _BROADCAST_TEMPLATE_BYTES else ngrams_df
    )


def _group_votes_by_diagonal(votes_df: DataFrame, ngram_size: int) -> DataFrame:
    """Collect the matched template `offsets` per diagonal, marking it `exact` if all are there."""
    diagonal = (col("place") - col("offset")).alias("diagonal")
    return (
        votes_df.groupBy("doc", "n_words", "template_id", "label", "length", diagonal)
        .agg(collect_set("offset").alias("offsets"))
        .withColumn("exact", size("offsets") == col("length") - ngram_size + 1)
    )


def _merge_diagonals(
    diagonals_df: DataFrame, ngram_size: int, max_diagonal_gap: int
) -> DataFrame:
    """Return one span per exact diagonal and per band of nearby inexact diagonals.

    `covered` is the number of template words matched by the span.
    """
    window = Window.partitionBy("doc").orderBy("template_id", "exact", "diagonal")
    starts_band = col("exact") | (
        col("diagonal") - lag("diagonal").over(window) > max_diagonal_gap
    )
    banded_df = diagonals_df.withColumn("apart", starts_band).withColumn(
        "band", count_if("apart").over(window)
    )
    offsets = array_distinct(flatten(collect_list("offsets")))
    word_offsets = flatten(
        transform(offsets, lambda start: sequence(start, start + ngram_size - 1))
    )
    return banded_df.groupBy(
        "doc", "n_words", "template_id", "label", "length", "exact", "band"
    ).agg(
        F.min(col("diagonal") + array_min("offsets")).cast("bigint").alias("start"),
        F.max(col("diagonal") + array_max("offsets") + ngram_size)
        .cast("bigint")
        .alias("stop"),
        size(array_distinct(word_offsets)).alias("covered"),
    )


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop fuzzy matches mostly covered by a higher-scoring match, e.g. of a similar license."""

    def is_suppressed(match: Column) -> Column:
        def suppresses_match(other: Column) -> Column:
            overlap = least(match["stop"], other["stop"]) - greatest(
                match["start"], other["start"]
            )
            return (other["score"] > match["score"]) & (
                2 * overlap > match["stop"] - match["start"]
            )

        return exists(matches, suppresses_match)

    return F.filter(matches, lambda match: match["exact"] | ~is_suppressed(match))
