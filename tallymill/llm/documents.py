"""Shared helpers for corpus operators: document keys, word tokenization and line removal.

A document is identified by its ID and text. A null ID is treated as a regular ID and sorts first.
Rows with the same ID but different text are distinct documents; rows matching on both are
duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymill.functions.arrays import evaluate_once
from tallymill.functions.fields import ascii_lower
from tallymill.operators.ranking import get_top_n_per_group

KEY_TYPE = "struct<doc_id: bigint, version: bigint>"
# A word is a run of ASCII digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def null_to_empty(column: str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def document_key() -> Column:
    """Build the `doc` key from `doc_id` and a hash of `text`. It is never null and sorts by ID."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("version")).alias("doc")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `doc` key and `text`, replacing null text with the empty string."""
    return docs.select(document_key(), null_to_empty("text").alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the `doc` key and nest all columns in a `row` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def deduplicate_documents(keyed_docs: DataFrame) -> DataFrame:
    """Keep one row per `doc` key. Duplicates are dropped both before and after the shuffle."""
    return get_top_n_per_group(keyed_docs, ["doc"], ["doc"], 1).select(
        *keyed_docs.columns
    )


def keep_documents(docs: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Return one row per document whose `doc` key is in `included_keys`, preserving all columns."""
    deduplicated = deduplicate_documents(select_keyed_rows(docs))
    return deduplicated.join(included_keys.select("doc"), "doc", "left_semi").select(
        "row.*"
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose `doc` key is not in `excluded_keys`, preserving all columns."""
    return (
        select_keyed_rows(docs)
        .join(excluded_keys.select("doc"), "doc", "left_anti")
        .select("row.*")
    )


def extract_words(text: Column) -> Column:
    """Tokenize text into words, lowercasing only the ASCII letters A-Z."""
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove lines by zero-based index. The text is unchanged if `line_numbers` is null."""

    def join_remaining(lines: Column) -> Column:
        indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(indices, lambda idx: get(lines, idx)), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        evaluate_once(split(text, "\n"), join_remaining)
    )
