"""Jobs that run the corpus operators on a directory of Parquet tables and return flat results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from tallymill.llm.contamination import find_contamination
from tallymill.llm.credentials import BASE_RULES, find_secrets
from tallymill.llm.language import predict_language, train_language_model
from tallymill.llm.license_texts import BASE_PHRASES
from tallymill.llm.licenses import find_licenses, create_template_table
from tallymill.llm.main_text import extract_main_text
from tallymill.llm.near_duplicates import cluster_near_duplicates
from tallymill.llm.neighbours import build_index, search
from tallymill.llm.packing import pack_documents
from tallymill.llm.repeated_lines import remove_repeated_lines
from tallymill.llm.tables import read_corpus_table
from tallymill.llm.tokens import get_default_vocabulary_path
from tallymill.llm.warc import read_archives, resolve_revisits, write_archives
from tallymill.sources.folders import materialize, create_scratch_folder


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document.

    `labels` lists all of them and `score` is the best match score. `n_base`, `first_word`,
    `last_word` and `base_labels` cover only the verbatim MIT, Apache 2 and CC BY-NC phrases.
    """
    matches_df = find_licenses(
        read_corpus_table(spark, data_dir, "documents"), create_template_table(spark)
    )
    base_matches = F.filter(
        "matches", lambda match: match["template_id"] < len(BASE_PHRASES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return matches_df.select(
        "doc_id",
        "n_words",
        _array_size(base_matches).alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        zeroifnull(array_max("matches.score")).alias("score"),
    )


def secret_scan(
    spark: SparkSession,
    data_dir: str,
    repository: str = "doc_id",
    owner: str = "source",
) -> DataFrame:
    """Locate secrets in each document and flag likely live ones based on where else they occur.

    Spans are `kind:start:end`, in code points. For assignments, access keys and hex strings they
    cover the whole match, so an assignment starts at its keyword, and `base_sha256` hashes only
    these spans. Other spans cover the secret value. `repository` and `owner` are column names.
    """
    secrets_df = find_secrets(
        read_corpus_table(spark, data_dir, "documents"), repository, owner
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def adjust_span_start(secret: Column) -> Column:
        start = when(secret["kind"].isin(base_kinds), secret["match_start"]).otherwise(
            secret["start"]
        )
        return secret.withField("start", start)

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["stop"])
        )
        return array_join(spans, ",")

    return secrets_df.withColumn(
        "secrets", sort_array(transform("secrets", adjust_span_start))
    ).select(
        "doc_id",
        *(
            _array_size(filter_secrets("kind", kind)).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        format_spans(filter_secrets("verdict", "live")).alias("live_spans"),
        format_spans(filter_secrets("verdict", "example")).alias("example_spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = predict_language(
        spark, train_language_model(docs_df.filter(~is_held_out)), col("text")
    )
    return docs_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    ).select(
        "doc_id", "held_out", col("guess.language").alias("lang_pred"), "guess.score"
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using five-word shingles."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs_df, threshold).drop("doc")


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(*tables, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(col("item_ids")).alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    vocabulary_file: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Return the position of each tokenised document chunk in the packed training sequences."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    chunks_df = pack_documents(
        docs_df, vocabulary_file or get_default_vocabulary_path(), capacity
    )
    return chunks_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20, count: int = 20
) -> DataFrame:
    """Find nearest neighbours by inner product for vectors with ids divisible by `query_every`."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors_df),
        vectors_df.filter(col("vec_id") % query_every == 0),
        count,
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as Zstandard WARC files, then read them back and list their records.

    A revisit's `refers_to` and `payload_bytes` come from the response record it references.
    """
    archive_dir = f"{output_dir or create_scratch_folder(spark)}/archives"
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload_bytes = octet_length("payload").cast("bigint").alias("payload_bytes")
    records_df = read_archives(spark, archive_dir).select(
        "record_id",
        "record_type",
        "refers_to",
        "page_id",
        "payload_digest",
        payload_bytes,
    )
    return resolve_revisits(materialize(records_df), "page_id", "payload_bytes").select(
        "page_id",
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    texts_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def line_dedup(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Remove document lines that duplicate an earlier line, exactly or within `max_edits` edits."""
    deduplicated_df = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), max_edits
    )
    return deduplicated_df.select(
        "row.doc_id",
        "text",
        _array_size(col("removed")).alias("n_removed"),
        array_join(col("removed").cast("array<string>"), ",").alias("removed_lines"),
    )


def _array_size(array: Column) -> Column:
    return size(array).cast("bigint")
