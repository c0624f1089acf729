"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is represented as an L2-normalised TF-IDF vector of hashed 1- to 3-grams. Spark computes
document frequencies over all labelled texts and scores every text. The weights are fitted on a
bounded sample by follow-the-regularised-leader (FTRL) with elastic-net penalties (McMahan et al.,
"Ad Click Prediction: a View from the Trenches", 2013), and probabilities are then calibrated by
temperature scaling (Guo et al., "On Calibration of Modern Neural Networks", 2017).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, when, xxhash64

from tallymill.llm.batches import (
    map_text_batches,
    find_run_boundaries,
    broadcast_with_code,
)
from tallymill.llm.documents import deduplicate_documents
from tallymill.operators.joins import add_group_aggregates
from tallymill.operators.ranking import get_top_n_per_group
from tallymill.sources.folders import materialize

UNDETERMINED = "und"
_FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_SHARE = 5

# A text's sparse feature vector, as (indices, values).
SparseFeatures = tuple[np.ndarray, np.ndarray]


class TrainingConfig(NamedTuple):
    """Sampling limits and FTRL hyperparameters.

    The sample has at most `rows_per_language` rows per language and `max_rows` in total. `l1` and
    `l2` are the elastic-net penalties; `rate` and `smoothing` set the per-coordinate learning rate.
    """

    rows_per_language: int = 1000
    max_rows: int = 20_000
    epochs: int = 3
    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


class LanguageModel(NamedTuple):
    """A trained language classifier with sparse weights.

    Only features with a non-zero weight have their own row in `weights`; the rest map to its last
    row, which is all zeros.
    """

    languages: list[str]
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: SparseFeatures) -> np.ndarray:
        """Return the calibrated logit of each language for a text's n-gram counts."""
        features, values = _tf_idf(counts, self.idf)
        return (
            values
            @ self.weights.take(self.weight_rows[features], axis=0)
            / self.temperature
        )


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, ignoring rows with no label or no letters.

    Texts are not truncated, and the sample is deduplicated. Sampling depends only on content
    hashes, never on ids or partitioning. If there are no valid rows, the model has no languages.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & _has_letter(col("text")))
    valid_df = valid_df.select("text", "lang")
    idf = _compute_idf(valid_df)
    sample = _sample_ngram_counts(valid_df, config)
    languages = sorted({language for language, _, _ in sample})
    training_set, calibration_set = [], []
    for language, position, counts in sample:
        split = training_set if position % _CALIBRATION_SHARE else calibration_set
        split.append((counts, languages.index(language)))
    examples = [(_tf_idf(counts, idf), label) for counts, label in training_set]
    model = LanguageModel(languages, idf, *_fit_ftrl(examples, len(languages), config))
    return model._replace(temperature=_calibrate_temperature(model, calibration_set))


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Return a struct of the full text's most likely `language` and its probability, `score`.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically.
    """
    broadcast_model = broadcast_with_code(spark, model)
    result_type = pa.struct([("language", pa.string()), ("score", pa.float64())])

    def predict_text(text: str | None) -> tuple[str, float]:
        if text is None or not broadcast_model.value.languages:
            return UNDETERMINED, 0.0
        probs = _softmax(
            broadcast_model.value.logits(_count_ngrams(text)).astype(np.float64)
        )
        return broadcast_model.value.languages[probs.argmax()], probs.max()

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array([predict_text(text.as_py()) for text in texts], result_type)

    predict_udf = arrow_udf(predict_batch, "struct<language: string, score: double>")
    return predict_udf(when(_has_letter(text), text))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _count_ngrams(text: str) -> SparseFeatures:
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype="<u4")
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        )
    features = np.sort(np.concatenate(ngram_hashes) >> np.uint32(32 - _FEATURE_BITS))
    bounds = find_run_boundaries(features)
    return features[bounds[:-1]].astype(np.int32), np.diff(bounds).astype(np.float32)


def _tf_idf(counts: SparseFeatures, idf: np.ndarray) -> SparseFeatures:
    features, term_freqs = counts
    values = (1 + np.log(term_freqs)) * idf[features]
    return features, values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _compute_idf(texts_df: DataFrame) -> np.ndarray:
    """Compute inverse document frequencies over all texts.

    Counts are pre-aggregated per partition, and the driver collects at most one row per feature.
    """
    doc_count_index = 1 << _FEATURE_BITS

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(doc_count_index + 1, dtype=np.int64)
        for batch in batches:
            doc_freqs[doc_count_index] += len(batch)
            for text in batch["text"]:
                doc_freqs[_count_ngrams(text.as_py())[0]] += 1
        seen = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": seen, "holders": doc_freqs[seen]})

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, holders bigint"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(doc_count_index + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[doc_count_index]) / (1 + doc_freqs[:doc_count_index]))
    ).astype(np.float32)


def _sample_ngram_counts(
    valid_df: DataFrame, config: TrainingConfig
) -> list[tuple[str, int, SparseFeatures]]:
    """Return a sample of (language, rank within language, n-gram counts), interleaving languages.

    Rows are sampled by hash before their texts are fetched. Hashes are uniformly distributed, so
    only slightly more rows than requested need ranking, however common a language is.
    """
    hashed_df = valid_df.select("*", xxhash64("text", "lang").alias("doc"))
    keys_df = add_group_aggregates(
        materialize(hashed_df.drop("text").distinct()), ["lang"], texts=count("*")
    )
    hash_quantile = col("doc") / 2.0**64 + 0.5
    candidates_df = keys_df.filter(
        hash_quantile * col("texts") <= 1.2 * config.rows_per_language + 100
    )
    sampled_keys_df = (
        get_top_n_per_group(candidates_df, ["lang"], ["doc"], config.rows_per_language)
        .orderBy("position", "lang")
        .limit(config.max_rows)
    )
    texts_df = deduplicate_documents(
        hashed_df.join(broadcast(sampled_keys_df.select("doc", "position")), "doc")
    )

    def count_batch_ngrams(batch: pa.RecordBatch) -> Iterator[list]:
        vectors = map(_count_ngrams, batch["text"].to_pylist())
        yield [batch["lang"], batch["position"], *map(list, zip(*vectors))]

    schema = "lang string, position int, features array<int>, times array<float>"
    counts_table = map_text_batches(texts_df, count_batch_ngrams, schema).toArrow()
    sample = [
        (
            lang.as_py(),
            position.as_py(),
            (features.values.to_numpy(), term_freqs.values.to_numpy()),
        )
        for lang, position, features, term_freqs in zip(*counts_table.columns)
    ]
    return sorted(sample, key=lambda row: (row[1], row[0]))


def _fit_ftrl(
    examples: list[tuple[SparseFeatures, int]], n_classes: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit with FTRL and return `weight_rows` and `weights`. The L1 penalty zeroes most weights."""
    seen = np.zeros(1 << _FEATURE_BITS, dtype=bool)
    for (features, _), _ in examples:
        seen[features] = True
    feature_to_row = np.cumsum(seen) - 1
    z, grad_sq_sum = np.zeros((2, seen.sum(), n_classes), dtype=np.float32)

    def compute_weights(z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z, -config.l1, config.l1) - z
        return thresholded / (
            (config.smoothing + np.sqrt(grad_sq_sum)) / config.rate + config.l2
        )

    for (features, values), label in examples * config.epochs:
        rows = feature_to_row[features]
        old_z = z.take(rows, axis=0)
        old_grad_sq_sum = grad_sq_sum.take(rows, axis=0)
        weights = compute_weights(old_z, old_grad_sq_sum)
        errors = _softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        grad_sq_sum[rows] = new_grad_sq_sum = old_grad_sq_sum + gradient**2
        sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(old_grad_sq_sum)) / config.rate
        z[rows] = old_z + gradient - sigma * weights

    weights = compute_weights(z, grad_sq_sum)
    is_nonzero = weights.any(axis=1)
    weight_rows = np.full(len(seen), is_nonzero.sum(), dtype=np.int32)
    weight_rows[np.flatnonzero(seen)[is_nonzero]] = np.arange(is_nonzero.sum())
    return weight_rows, np.vstack(
        [weights[is_nonzero], np.zeros((1, n_classes), dtype=np.float32)]
    )


def _calibrate_temperature(
    model: LanguageModel, held_out: list[tuple[SparseFeatures, int]]
) -> float:
    """Return the temperature that minimises cross-entropy on held-out examples.

    As in Platt scaling, the targets are smoothed with a pseudocount of one. Otherwise a perfectly
    classified sample would drive the temperature to zero.
    """
    if not held_out:
        return 1.0
    logits = np.array(
        [model.logits(counts) for counts, _ in held_out], dtype=np.float64
    )
    smoothing = 1 / (len(held_out) + 1)
    n_classes = len(model.languages)
    targets = (
        np.eye(n_classes)[[label for _, label in held_out]] * (1 - smoothing)
        + smoothing / n_classes
    )

    def compute_loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=compute_loss))
