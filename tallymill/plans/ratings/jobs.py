"""Entry points for the rating jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tallymill.plans.ratings import biases, lines, movies
from tallymill.sources.files import read_lines
from tallymill.sources.output import RunOutput, get_rejected_rows
from tallymill.sources.tables import read_table


def rating_histogram(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str | None = None,
    fail_on_rejects: bool = False,
    field: int = lines.STARS_FIELD,
) -> DataFrame:
    """Count each rating value in tab-separated rating files, sorted by ascending count."""
    raw_lines = read_lines(spark, ratings_path)
    short_lines = get_rejected_rows(raw_lines, when(~lines.has_stars(field), "short"))
    RunOutput(spark, output_dir, fail_on_rejects).quarantine(
        short_lines, "rating_lines"
    )
    return lines.star_counts(raw_lines, field).orderBy("count", "rating")


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user and movie."""
    return lines.latest_ratings(
        lines.ratings(read_table(spark, data_dir, "rating_lines"))
    )


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating histogram and mean rating for each movie."""
    return movies.summarize_ratings(current_ratings(spark, data_dir))


def similar_movies(
    spark: SparkSession, data_dir: str, count: int = 10, min_common_fans: int = 5
) -> DataFrame:
    """Find the most similar movies for each movie, based on the users who rated both highly."""
    return movies.find_similar_movies(
        current_ratings(spark, data_dir), count, min_common_fans
    )


def rating_bias_scores(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute movie scores adjusted for user rating bias."""
    return biases.compute_bias_adjusted_scores(
        current_ratings(spark, data_dir), iterations
    )
