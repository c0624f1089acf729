"""Entry points for the text jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.rows import ensure_min_parallelism
from tallymill.plans.texts import documents
from tallymill.sources.tables import read_table


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def remove_char_runs(
    spark: SparkSession, data_dir: str, run_length: int = 3
) -> DataFrame:
    """Remove runs of identical characters from each text in a fixed number of passes."""
    return documents.compress_texts(_read_documents(spark, data_dir), run_length)


def remove_char_runs_fully(
    spark: SparkSession, data_dir: str, run_length: int = 2
) -> DataFrame:
    """Remove runs of identical characters from each text until none remain."""
    return documents.compress_texts_fully(_read_documents(spark, data_dir), run_length)


def shortest_covering_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each text's shortest substring with all its distinct characters."""
    return documents.compute_shortest_covering_spans(_read_documents(spark, data_dir))
