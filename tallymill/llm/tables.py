"""The corpus tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its stored schema, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
