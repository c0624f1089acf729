"""Entry points for the model training jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.models import (
    complaints,
    ratings,
    readers,
    recommendations,
    traffic,
    visits,
)
from tallymill.plans.ratings.jobs import current_ratings
from tallymill.plans.weblog.jobs import read_requests
from tallymill.sources.tables import read_table, read_tables


def rating_prediction(
    spark: SparkSession, data_dir: str, rank: int = 4, iterations: int = 8
) -> DataFrame:
    """Return each user's held-out latest rating and its prediction from all other ratings."""
    training, held_out = ratings.split_leave_last_out(current_ratings(spark, data_dir))
    return ratings.predict_stars(training, held_out, rank, iterations)


def movie_recommendations(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    groups: int = 12,
    iterations: int = 8,
) -> DataFrame:
    """Recommend unrated movies to each user, training without their held-out latest rating.

    Users are clustered into `groups` preference groups and receive their group's top movies.
    """
    training, _ = ratings.split_leave_last_out(current_ratings(spark, data_dir))
    return recommendations.recommend(training, count, groups, iterations)


def complaint_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the complaint risk of each sold item from sales and production records."""
    tables = read_tables(spark, data_dir, "production_logs", "invoices", "complaints")
    return complaints.predict_complaint_risk(*tables)


def reader_segments(spark: SparkSession, data_dir: str, segments: int = 6) -> DataFrame:
    """Cluster bookstore customers by the genres they buy."""
    tables = read_tables(spark, data_dir, "book_customers", "book_purchases", "books")
    return readers.segment(readers.build_genre_profiles(*tables), segments)


def time_spent_prediction(
    spark: SparkSession, data_dir: str, held_out_days: int = 14
) -> DataFrame:
    """Return each user's actual and predicted time per visit for the held-out final days."""
    return visits.predict_time_spent(
        read_table(spark, data_dir, "site_visits"), held_out_days
    )


def traffic_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 4.0, max_gap_days: int = 7
) -> DataFrame:
    """Score each API method's hourly traffic against its baseline and flag incidents.

    Hours with no requests are also scored, unless the entire log has a gap over `max_gap_days`.
    """
    return traffic.score_hours(read_requests(spark, data_dir), threshold, max_gap_days)
