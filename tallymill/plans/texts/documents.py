"""Character-level transformations. Documents are independent, so no grouping is needed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from tallymill.functions import characters


def compress_texts(documents: DataFrame, run_length: int) -> DataFrame:
    """Remove runs of identical characters from each text in a fixed number of passes."""
    compressed = characters.remove_runs(col("text"), run_length)
    return documents.select("doc_id", compressed.alias("compressed"))


def compress_texts_fully(documents: DataFrame, run_length: int) -> DataFrame:
    """Remove runs of identical characters until none remain, and count the characters removed."""
    compressed = characters.remove_runs_fully(col("text"), run_length)
    removed_count = length("text") - length(compressed)
    return documents.select(
        "doc_id", compressed.alias("compressed"), removed_count.alias("removed_chars")
    )


def compute_shortest_covering_spans(documents: DataFrame) -> DataFrame:
    """Compute the length of each text's shortest substring with all its distinct characters."""
    return documents.select(
        "doc_id", characters.covering_span(col("text")).alias("span_length")
    )
