"""Test the models for holdout accuracy, data leakage and robustness to edge-case input."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, xxhash64

from tallymill.models import complaints, jobs, ratings, recommendations, traffic, visits
from tallymill.plans.audience.expected_sql import DATED_VISITS_SQL
from tallymill.plans.manufacturing.expected_sql import (
    COMPLAINT_MATCHES_SQL,
    SALE_LINES_SQL,
)
from tallymill.plans.ratings.expected_sql import CURRENT_RATINGS_SQL
from tallymill.plans.ratings.movies import find_similar_movies
from tallymill.sources.tables import read_table, read_tables
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    create_df,
    collect_rows,
    get_sample_dir,
    write_tables,
)


def query_duckdb(data_dir, sql):
    result = connect_duckdb(data_dir).execute(sql)
    return pd.DataFrame(
        result.fetchall(), columns=[column[0] for column in result.description]
    )


def to_pandas(df):
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def get_sorted_keys(pdf, *columns):
    return sorted(zip(*(pdf[column] for column in columns)))


def split_ratings(data_dir):
    ratings_pdf = query_duckdb(
        data_dir,
        f"""SELECT *, count(*) OVER own >= 5
                   AND row_number() OVER (own ORDER BY rated_at DESC, movie_id DESC) = 1 AS held_out
            FROM ({CURRENT_RATINGS_SQL}) WINDOW own AS (PARTITION BY user_id)""",
    )
    is_holdout = ratings_pdf.held_out.astype(bool)
    return ratings_pdf[~is_holdout], ratings_pdf[is_holdout]


def test_rating_prediction_beats_mean_baseline(spark, data_dir):
    train_pdf, holdout_pdf = split_ratings(data_dir)
    result_pdf = to_pandas(jobs.rating_prediction(spark, data_dir))
    assert get_sorted_keys(
        result_pdf, "user_id", "movie_id", "stars"
    ) == get_sorted_keys(holdout_pdf, "user_id", "movie_id", "stars")
    assert result_pdf.predicted.between(1, 5).all()
    if len(result_pdf) >= 200:
        errors = [
            np.linalg.norm(result_pdf.stars - prediction)
            for prediction in (result_pdf.predicted, train_pdf.stars.mean())
        ]
        assert errors[0] < 0.75 * errors[1]


def test_rating_model_learns_preferences_from_skewed_data(spark):
    # Two user groups have opposite preferences that bias terms alone cannot model; IDs exceed 32 bits.
    ratings_df = spark.range(4500).selectExpr(
        "if(id < 3000, id div 10, id) + 9000000000 AS user_id",
        "if(id < 3000, id % 10, 0) AS movie_id",
        "if(user_id % 2 = movie_id % 2, 5, 1) AS stars",
    )
    is_holdout = (xxhash64("user_id", "movie_id") % 10 == 0) & (
        col("user_id") < 9000000300
    )
    result_df = ratings.predict_stars(
        ratings_df.where(~is_holdout), ratings_df.where(is_holdout)
    )
    assert (
        result_df.agg(avg(F.abs(result_df.stars - result_df.predicted))).first()[0]
        < 0.5
    )


@pytest.mark.parametrize("job", [jobs.rating_prediction, jobs.movie_recommendations])
def test_holdout_ratings_do_not_leak_into_training(spark, tmp_path, job):
    train_pdf, holdout_pdf = split_ratings(get_sample_dir("sf0.001"))

    def run_with_holdout_rating(name, stars):
        ratings_pdf = pd.concat([train_pdf, holdout_pdf.assign(stars=stars)]).drop(
            columns="held_out"
        )
        lines = ["\t".join(map(str, row)) for row in ratings_pdf.to_numpy()]
        return job(
            spark, write_tables(tmp_path / name, rating_lines=lines), iterations=2
        ).drop("stars")

    assert_rows_equal(
        run_with_holdout_rating("loved", 5),
        collect_rows(run_with_holdout_rating("hated", 1)),
    )


def test_recommendations(spark, data_dir):
    train_pdf, holdout_pdf = split_ratings(data_dir)
    result_pdf = to_pandas(jobs.movie_recommendations(spark, data_dir))
    unseen = {
        user: set(train_pdf.movie_id) - set(user_pdf.movie_id)
        for user, user_pdf in train_pdf.groupby("user_id")
    }
    assert set(result_pdf.user_id) == {user for user in unseen if unseen[user]}
    for user, user_pdf in result_pdf.sort_values("position").groupby("user_id"):
        assert list(user_pdf.position) == list(range(1, min(10, len(unseen[user])) + 1))
        assert user_pdf.movie_id.is_unique and set(user_pdf.movie_id) <= unseen[user]
        assert (
            np.isfinite(user_pdf.score).all() and user_pdf.score.is_monotonic_decreasing
        )
    relevant_pdf = holdout_pdf[holdout_pdf.stars >= 4]
    if len(relevant_pdf) >= 100:
        expected_random_hits = sum(
            10 / len(unseen[user]) for user in relevant_pdf.user_id
        )
        assert (
            len(relevant_pdf.merge(result_pdf, on=["user_id", "movie_id"]))
            > 5 * expected_random_hits
        )


def test_recommendations_are_personalized(spark):
    rating_rows = [
        (user, user % 2 * 10 + movie, 5) for user in range(20) for movie in range(3)
    ]
    train_df = create_df(
        spark,
        [*rating_rows, (100, 0, 5), (101, 10, 5)],
        "user_id bigint, movie_id bigint, stars int",
    )
    result_df = (
        recommendations.recommend(train_df, 2)
        .where("user_id >= 100")
        .select("user_id", "movie_id")
    )
    assert_rows_equal(result_df, [(100, 1), (100, 2), (101, 11), (101, 12)])


def test_heavy_users_do_not_cause_pairwise_row_explosion(spark):
    # Generating all movie pairs would produce 200 million rows for each of the six users.
    heavy_user_ratings_df = spark.range(120_000).selectExpr(
        "id % 6 AS user_id", "id div 6 AS movie_id", "5 AS stars"
    )
    train_df = heavy_user_ratings_df.union(
        create_df(spark, [(9, 0, 5)], "user_id bigint, movie_id bigint, stars int")
    )
    recommendations_df = recommendations.recommend(train_df, 3, iterations=2).select(
        "user_id", "movie_id"
    )
    assert_rows_equal(recommendations_df, [(9, 1), (9, 2), (9, 3)])
    similar_df = find_similar_movies(train_df, 2, 5).where("movie_id IN (0, 2, 19999)")
    assert_rows_equal(
        similar_df.select("movie_id", "other_movie_id", "similarity"),
        [
            (0, 1, 6 / 7),
            (0, 2, 6 / 7),
            (2, 1, 1.0),
            (2, 3, 1.0),
            (19999, 1, 1.0),
            (19999, 2, 1.0),
        ],
    )


def test_complaint_risk(spark, data_dir):
    expected_pdf = query_duckdb(
        data_dir,
        f"""SELECT DISTINCT invoice_id, item, m.quantity IS NOT NULL AS complained,
                   invoice_id % 5 = 0 AS held_out
            FROM ({SALE_LINES_SQL}) LEFT JOIN ({COMPLAINT_MATCHES_SQL}) m USING (invoice_id, item)
            WHERE invoice_id IS NOT NULL""",
    )
    result_pdf = to_pandas(jobs.complaint_risk(spark, data_dir))
    assert get_sorted_keys(result_pdf, *expected_pdf.columns) == get_sorted_keys(
        expected_pdf, *expected_pdf.columns
    )
    assert result_pdf.risk.between(0, 1).all()
    holdout_pdf = result_pdf[result_pdf.held_out.astype(bool)]
    if (positives := holdout_pdf.complained.sum()) >= 200:
        mann_whitney_u = (
            holdout_pdf.risk.rank()[holdout_pdf.complained].sum()
            - positives * (positives + 1) / 2
        )
        assert mann_whitney_u / positives / (len(holdout_pdf) - positives) > 0.68


def test_holdout_complaints_do_not_leak_into_training(spark):
    logs_df, invoices_df, complaints_df = read_tables(
        spark, get_sample_dir("sf0.001"), "production_logs", "invoices", "complaints"
    )
    risks = [
        complaints.predict_complaint_risk(
            logs_df, invoices_df, input_complaints_df
        ).drop("complained")
        for input_complaints_df in (
            complaints_df,
            complaints_df.where("invoice_id % 5 <> 0"),
        )
    ]
    assert_rows_equal(risks[0], collect_rows(risks[1]))


def test_reader_segments(spark, data_dir):
    purchases_pdf = query_duckdb(
        data_dir,
        """SELECT cust_id, genre, count(*) OVER (PARTITION BY cust_id) AS purchases
           FROM book_purchases JOIN book_customers ON cust_id = customer_id
           JOIN books ON isbn = book_isbn
           WHERE genre IS NOT NULL QUALIFY purchases >= 5""",
    )
    result_pdf = to_pandas(jobs.reader_segments(spark, data_dir))
    assert get_sorted_keys(result_pdf, "cust_id", "purchases") == sorted(
        set(get_sorted_keys(purchases_pdf, "cust_id", "purchases"))
    )
    if len(result_pdf) >= 200:
        profiles_pdf = pd.crosstab(
            purchases_pdf.cust_id, purchases_pdf.genre, normalize="index"
        ).loc[result_pdf.cust_id]
        centroids_pdf = profiles_pdf.groupby(result_pdf.segment.to_numpy()).transform(
            "mean"
        )
        within_cluster_sse, total_sse = (
            ((profiles_pdf - centroid) ** 2).to_numpy().sum()
            for centroid in (centroids_pdf, profiles_pdf.mean())
        )
        assert (
            set(result_pdf.segment) == set(range(6))
            and within_cluster_sse < 0.4 * total_sse
        )


def test_time_spent_prediction_beats_mean_baseline(spark, data_dir):
    expected_pdf = query_duckdb(
        data_dir,
        f"""SELECT user_id, visit_day, avg(time_spent) AS actual,
                   visit_day > max(visit_day) OVER () - 14 AS recent
            FROM ({DATED_VISITS_SQL})
            WHERE user_id IS NOT NULL AND time_spent IS NOT NULL GROUP BY 1, 2""",
    )
    is_holdout = expected_pdf.recent.astype(bool)
    columns = ("user_id", "visit_day", "actual")
    result_pdf = to_pandas(jobs.time_spent_prediction(spark, data_dir))
    assert get_sorted_keys(result_pdf, *columns) == get_sorted_keys(
        expected_pdf[is_holdout], *columns
    )
    assert np.isfinite(result_pdf.predicted.astype(float)).all()
    if len(result_pdf) >= 200:
        errors = [
            (result_pdf.actual - prediction).abs().mean()
            for prediction in (
                result_pdf.predicted,
                expected_pdf.actual[~is_holdout].mean(),
            )
        ]
        assert errors[0] < 0.6 * errors[1]


def test_holdout_time_spent_does_not_leak_into_training(spark, odd_data):
    visits_df = read_table(spark, odd_data, "site_visits")
    perturbed_df = visits_df.withColumn(
        "time_spent",
        expr("if(visited_on >= '2025-01-07', time_spent div 2, time_spent)"),
    )
    predictions = [
        visits.predict_time_spent(df, 26).drop("actual")
        for df in (visits_df, perturbed_df)
    ]
    assert predictions[0].count() == 4
    assert_rows_equal(predictions[0], collect_rows(predictions[1]))


def test_flags_exactly_the_injected_incidents(spark):
    rng = random.Random(6)
    start = dt.datetime(2025, 3, 3)
    injected_incidents = {
        (30, "find"): "errors",
        (55, "find"): "slow",
        (80, "save"): "slump",
        (101, "save"): "surge",
    }
    request_rows = []
    for hour in range(5 * 24):
        for method, baseline_latency in ("find", 0.02), ("save", 0.5):
            symptom = injected_incidents.get((hour, method))
            volume = {"slump": 0, "surge": 5}.get(symptom, 1) * (
                40 + hour % 24 + rng.randint(-5, 5)
            )
            for _ in range(volume):
                status = (
                    503
                    if rng.random() < (0.4 if symptom == "errors" else 0.01)
                    else 200
                )
                latency = (
                    baseline_latency
                    * rng.lognormvariate(0, 0.5)
                    * (4 if symptom == "slow" else 1)
                )
                request_rows.append(
                    (start + dt.timedelta(hours=hour), method, status, latency)
                )
    requests_df = create_df(
        spark,
        request_rows,
        "request_time timestamp, method string, status int, backend_seconds double",
    )
    flagged_df = traffic.score_hours(requests_df, 4.0).where(
        "incident AND scope = 'method'"
    )
    expected = [
        (start + dt.timedelta(hours=hour), method, name)
        for (hour, method), name in injected_incidents.items()
    ]
    assert_rows_equal(flagged_df.select("hour_start", "method", "symptoms"), expected)


def test_zero_traffic_day_is_flagged_and_outlier_timestamp_adds_one_hour(spark):
    requests_df = jobs.read_requests(spark, get_sample_dir("sf0.1")).where(
        "request_day <> '2025-03-11'"
    )
    outlier_df = requests_df.limit(1).withColumn(
        "request_time", lit("1969-12-31 05:00:00").cast("timestamp")
    )
    site_pdf = to_pandas(
        traffic.score_hours(requests_df.union(outlier_df), 4.0).where("scope = 'site'")
    )
    zero_traffic_pdf = site_pdf[site_pdf.hour_start.dt.date == dt.date(2025, 3, 11)]
    assert list(zero_traffic_pdf.symptoms) == ["slump"] * 24
    assert len(site_pdf) <= 14 * 24 + 1
    pooled_error_rate = (
        site_pdf.error_rate * site_pdf.requests
    ).sum() / site_pdf.requests.sum()
    assert site_pdf.usual_error_rate.max() < 0.9 * pooled_error_rate


def test_traffic_scores_account_for_every_request(spark, data_dir):
    result_pdf = to_pandas(jobs.traffic_anomalies(spark, data_dir))
    total = jobs.read_requests(spark, data_dir).count()
    assert [
        result_pdf.requests[result_pdf.scope == scope].sum()
        for scope in ("site", "method")
    ] == [total, total]
    assert result_pdf.incident.sum() <= 0.01 * len(result_pdf)
