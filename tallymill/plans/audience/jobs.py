"""Entry points for the audience jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.plans.audience import active_users, cumulative, people, retention, visits
from tallymill.sources.files import read_lines, write_table
from tallymill.sources.output import RunOutput, get_rejected_rows
from tallymill.sources.tables import read_table
from tallymill.sources.views import run_sql

PEOPLE_IN_AGE_RANGE_SQL = (
    "SELECT * FROM IDENTIFIER(:view) WHERE age BETWEEN :min_age AND :max_age"
)


def teenagers_from_csv(
    spark: SparkSession,
    people_path: str,
    min_age: int = 13,
    max_age: int = 19,
    view: str = "people",
    output_dir: str | None = None,
    fail_on_rejects: bool = False,
) -> DataFrame:
    """Read headerless CSV files and return the people in an age range (teenagers by default).

    All parsed records remain queryable through the SQL view named by `view`.
    """
    lines = read_lines(spark, people_path)
    output = RunOutput(spark, output_dir, fail_on_rejects)
    output.quarantine(get_rejected_rows(lines, people.person_fault()), "people_lines")
    parameters = {"view": view, "min_age": min_age, "max_age": max_age}
    return run_sql(
        spark, PEOPLE_IN_AGE_RANGE_SQL, {view: people.typed_people(lines)}, parameters
    )


def _read_people_and_visits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    parsed_people = people.typed_people(read_table(spark, data_dir, "people_lines"))
    return parsed_people, read_table(spark, data_dir, "site_visits")


def running_avg_range(
    spark: SparkSession, data_dir: str, user_ids: Sequence[int] = (1, 2)
) -> DataFrame:
    """Compute the cumulative average time spent by `user_ids`. Same-day visits share a value."""
    parsed_people, site_visits = _read_people_and_visits(spark, data_dir)
    filtered_visits = site_visits.filter(col("user_id").isin(*user_ids))
    return cumulative.average_by_day(
        parsed_people.filter(col("id").isin(*user_ids)), filtered_visits
    )


def running_avg_rows(
    spark: SparkSession, data_dir: str, excluded_user_id: int = 3
) -> DataFrame:
    """Compute the cumulative average time spent at each visit, excluding one user."""
    parsed_people, site_visits = _read_people_and_visits(spark, data_dir)
    filtered_visits = site_visits.filter(col("user_id") != excluded_user_id)
    return cumulative.average_by_visit(parsed_people, filtered_visits)


def engagement_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate people, friends, visits and time spent by age."""
    return people.aggregate_engagement_by_age(*_read_people_and_visits(spark, data_dir))


def user_running_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's cumulative average time spent, by day."""
    return visits.compute_user_running_means(read_table(spark, data_dir, "site_visits"))


def rolling_week_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user and site-wide average time spent over a rolling seven calendar days."""
    return visits.compute_rolling_means(
        read_table(spark, data_dir, "site_visits"), days=7
    )


def visit_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative time spent for cohorts based on the week of first visit."""
    return retention.compute_weekly_cohorts(read_table(spark, data_dir, "site_visits"))


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Sequence[int] = active_users.PERIOD_DAYS,
) -> DataFrame:
    """Write daily HLL sketches to `daily_users` and estimate active users per period from them."""
    summaries = active_users.build_daily_summaries(
        read_table(spark, data_dir, "site_visits")
    )
    daily_users = write_table(
        summaries, RunOutput(spark, output_dir).path("daily_users")
    )
    return active_users.estimate_rolling_active_users(daily_users, periods)
