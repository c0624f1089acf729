"""Test language identification on held-out rows."""

import zlib

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tallymill.llm import jobs
from tallymill.llm.language import (
    TrainingConfig,
    predict_language,
    train_language_model,
)
from tests.llm.corpus import (
    write_corpus_dir,
    make_documents_df,
    text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows

# Two synthetic languages.
ALPHABETS = {"la": "aeiklmnst", "gr": "αβγδεζηθaei"}
LABELLED_ROWS = [
    (n, text(30, n, ALPHABETS[lang]), lang) for n, lang in enumerate(["la", "gr"] * 30)
]


def make_labelled_df(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string, lang string")
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_data):
    ground_truth = spark.read.parquet(f"{sample_data}/documents.parquet")
    held_out = (
        jobs.language_id(spark, sample_data)
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    count, accuracy, confidence = held_out.agg(
        F.count("*"), avg(is_correct), avg("score")
    ).first()
    assert count == sum(
        zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in ground_truth.collect()
    )
    assert accuracy > 0.97 and abs(confidence - accuracy) < 0.03


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    relabelled = [
        (n, content, "xx" if zlib.crc32(str(n).encode()) % 4 == 2 else lang)
        for n, content, lang in LABELLED_ROWS
    ]
    baseline = jobs.language_id(
        spark, write_corpus_dir(spark, tmp_path / "a", documents=LABELLED_ROWS)
    )
    result = jobs.language_id(
        spark, write_corpus_dir(spark, tmp_path / "b", documents=relabelled[::-1])
    )
    assert_rows_equal(result, collect_rows(baseline))


def test_handles_edge_case_rows_in_training_and_prediction(spark):
    edge_cases = [
        (None, None, "la"),
        (1, "123", "zz"),
        (2, "words", None),
        *[LABELLED_ROWS[0]] * 50,
    ]
    model = train_language_model(
        make_labelled_df(spark, LABELLED_ROWS + edge_cases),
        TrainingConfig(rows_per_language=20),
    )
    assert model.languages == ["gr", "la"]
    mostly_greek = f"{text(20, 1, ALPHABETS['la'])} {text(80_000, 2, ALPHABETS['gr'])}"
    texts = [None, "", "12 + 3 😀", mostly_greek, text(9, 99, ALPHABETS["la"])]
    prediction = predict_language(spark, model, col("text")).alias("guess")
    predictions = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", prediction
    )
    assert_rows_equal(
        predictions.selectExpr("doc_id", "guess.language", "round(guess.score)"),
        [
            (0, "und", 0.0),
            (1, "und", 0.0),
            (2, "und", 0.0),
            (3, "gr", 1.0),
            (4, "la", 1.0),
        ],
    )


def test_l1_penalty_produces_sparse_weights(spark):
    dense, sparse = (
        train_language_model(
            make_labelled_df(spark, LABELLED_ROWS), TrainingConfig(l1=l1)
        )
        for l1 in (0, 0.05)
    )
    assert 0 < np.count_nonzero(sparse.weights) < np.count_nonzero(dense.weights) / 3


def test_language_is_undetermined_without_labels(spark, tmp_path):
    unlabelled_dir = write_corpus_dir(
        spark, tmp_path / "a", documents=[(None, "some words")]
    )
    assert_rows_equal(
        jobs.language_id(spark, unlabelled_dir), [(None, False, "und", 0.0)]
    )
    assert_rows_equal(
        jobs.language_id(spark, write_corpus_dir(spark, tmp_path / "b", documents=[])),
        [],
    )
