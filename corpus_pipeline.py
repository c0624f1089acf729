"""Five-stage pipeline from raw documents to packed training sequences, persisting each stage.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the input columns, whatever their names. Rows with the same id and text count as one
document, null ids sort first, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallymill.llm.contamination import drop_contaminated
from tallymill.llm.language import predict_language, train_language_model
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.packing import pack_documents
from tallymill.llm.repeated_lines import remove_repeated_lines
from tallymill.llm.tables import read_corpus_table
from tallymill.llm.tokens import get_default_vocabulary_path
from tallymill.sources.files import write_table
from tallymill.sources.folders import (
    exists,
    list_matching_names,
    create_scratch_folder,
    scratch_scope,
)

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score at least `MIN_LANGUAGE_SCORE` for one of the labelled languages.

    Texts that are null or contain no letters are dropped. Individual documents do not need a `lang`
    label, but if none has one there is no training data, and all documents are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    return docs.filter(
        predict_language(spark, model, col("text"))["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, recompute `n_chars` and drop documents that become blank as a result.

    This also drops duplicates of earlier documents, however short their lines are. Documents with
    no removed lines pass through unchanged, including null and empty ones.
    """
    is_unchanged = size("removed") == 0
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    deduplicated_df = remove_repeated_lines(docs).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    return deduplicated_df.select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Null and empty texts share a cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return the segments with their token ids."""
    return pack_documents(docs, get_default_vocabulary_path())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir` and return the packed segments.

    Each stage writes Parquet to a directory named after it under `output_dir` (scratch space by
    default), which the next stage reads. A stage's scratch tables are cleaned up after its write.

    With `resume`, stages completed by a failed run are skipped; the input must be unchanged. Output
    is never overwritten: a non-empty directory for a pending stage raises `FileExistsError`.
    """
    base_dir = output_dir or create_scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    pending_stages = [(f"{base_dir}/{name}", stage) for name, stage in STAGES]
    while (
        resume and pending_stages and exists(spark, f"{pending_stages[0][0]}/_SUCCESS")
    ):
        docs = spark.read.parquet(pending_stages.pop(0)[0])
    for path, _ in pending_stages:
        if list_matching_names(spark, f"{path}/*"):
            raise FileExistsError(f"{path} holds files of an earlier run.")
    for path, stage in pending_stages:
        with scratch_scope():
            # Use append mode because a failed write leaves an empty directory behind.
            docs = write_table(stage(spark, docs, sf_dir), path, mode="append")
    return docs
