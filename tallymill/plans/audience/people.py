"""People records: comma-separated ID, name, age and friend count. Quoting is not supported."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from tallymill.functions.fields import (
    INTEGER_PATTERN,
    LONG_PATTERN,
    get_line_error,
    parse_fields,
)
from tallymill.functions.measures import sum_or_zero
from tallymill.operators.ranking import greatest_per_key
from tallymill.plans.audience.visits import aggregate_visits

SEPARATOR = ","
PEOPLE_SCHEMA = "id bigint, name string, age int, num_friends int"


def person_fault() -> Column:
    """Return the validation error for `line` (short or invalid), or null if it is valid."""
    return get_line_error(
        col("line"), SEPARATOR, LONG_PATTERN, "[^,]*", INTEGER_PATTERN, INTEGER_PATTERN
    )


def typed_people(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed rows. Duplicate lines and IDs are kept."""
    return lines.filter(person_fault().isNull()).select(
        parse_fields(col("line"), SEPARATOR, PEOPLE_SCHEMA)
    )


def aggregate_engagement_by_age(people: DataFrame, visits: DataFrame) -> DataFrame:
    """Aggregate people, friends, visits and time spent by age.

    People are deduplicated by ID, keeping the record with the highest age.
    """
    unique_people = greatest_per_key(
        people.drop("name"), ["id"], ["age", "num_friends"]
    )
    user_totals = aggregate_visits(visits, col("user_id").alias("id"))
    return (
        unique_people.join(user_totals, "id", "left")
        .groupBy("age")
        .agg(
            count("*").alias("people"),
            avg("num_friends").alias("mean_friends"),
            sum_or_zero("visits").alias("visits"),
            try_divide(F.sum("minutes"), F.sum("timed_visits")).alias(
                "mean_time_spent"
            ),
        )
    )
