"""Parse tab-separated rating lines: user ID, movie ID, stars and timestamp in seconds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallymill.functions.fields import (
    LONG_PATTERN,
    get_field,
    has_fields,
    get_line_error,
    parse_fields,
)
from tallymill.operators.ranking import greatest_per_key

SEPARATOR = "\t"
STARS_FIELD = 2
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, stars int, rated_at bigint"
RATING_KEYS = ("user_id", "movie_id")
# Deduplication keeps the rating that sorts highest by these columns for each user and movie.
RECENCY_COLUMNS = ("rated_at", "stars")


def has_stars(field: int = STARS_FIELD) -> Column:
    """Check whether `line` has enough fields to include the star rating."""
    return has_fields(col("line"), SEPARATOR, field + 1)


def star_counts(lines: DataFrame, field: int = STARS_FIELD) -> DataFrame:
    """Count lines per raw `rating` value, valid or not, in a batch or streaming DataFrame."""
    rating = get_field(col("line"), SEPARATOR, field).alias("rating")
    return lines.filter(has_stars(field)).groupBy(rating).count()


def rating_fault() -> Column:
    """Return the validation error for `line` (`short` or `invalid`), or null if it is valid."""
    return get_line_error(
        col("line"), SEPARATOR, LONG_PATTERN, LONG_PATTERN, "[1-5]", LONG_PATTERN
    )


def ratings(lines: DataFrame) -> DataFrame:
    """Parse each valid rating line into a typed row."""
    return lines.filter(rating_fault().isNull()).select(
        parse_fields(col("line"), SEPARATOR, RATINGS_SCHEMA)
    )


def latest_ratings(typed: DataFrame) -> DataFrame:
    """Return the latest rating for each user and movie, breaking ties by most stars."""
    return greatest_per_key(typed, RATING_KEYS, RECENCY_COLUMNS)
