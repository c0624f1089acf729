"""Cumulative average time spent, over a global ordering of all visits by known users.

A visit counts once per matching row in the people table, and `visited_on` is sorted as a string,
whether or not it is a valid date. Duplicate visits are aggregated into counts instead of sorted,
running totals are computed per range partition, and the counts are expanded back into rows at the
end. This keeps a busy day or a heavily duplicated visit from landing on a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tallymill.operators.joins import skew_join
from tallymill.operators.ordered import add_running_totals
from tallymill.operators.rows import repeat_rows

_SMALL_FANOUT_THRESHOLD = 100


def _get_weighted_visits(people: DataFrame, visits: DataFrame) -> DataFrame:
    """Return visits by known users, with the number of matching `people` rows in `copies`."""
    id_counts = people.groupBy(col("id").alias("user_id")).agg(
        count("*").alias("copies")
    )
    return skew_join(visits, id_counts, ["user_id"])


def average_by_day(people: DataFrame, visits: DataFrame) -> DataFrame:
    """Return one row per visit, with the average through the end of its day (a RANGE frame)."""
    time_spent = col("time_spent")
    copies = col("copies")
    daily_totals = (
        _get_weighted_visits(people, visits)
        .groupBy("visited_on")
        .agg(
            F.sum(copies).alias("copies"),
            F.sum(time_spent * copies).alias("minutes"),
            F.sum(when(time_spent.isNotNull(), copies)).alias("timed"),
        )
    )
    running_totals = add_running_totals(
        daily_totals,
        ["visited_on"],
        minutes_so_far=col("minutes"),
        timed_so_far=col("timed"),
    )
    averages = running_totals.select(
        "visited_on",
        try_divide("minutes_so_far", "timed_so_far").alias("running_avg"),
        "copies",
    )
    return repeat_rows(averages, "copies").select("visited_on", "running_avg")


def average_by_visit(people: DataFrame, visits: DataFrame) -> DataFrame:
    """Return one row per visit, with the average through that visit (a ROWS frame).

    Visits on the same day are ordered by user, then by time spent.
    """
    sort_cols = ["visited_on", "user_id", "time_spent"]
    minutes = zeroifnull("time_spent")
    has_duration = col("time_spent").isNotNull().cast("int")
    copies = col("copies")
    visit_counts = (
        _get_weighted_visits(people, visits)
        .groupBy(*sort_cols)
        .agg(F.sum(copies).alias("copies"))
    )
    running_totals = add_running_totals(
        visit_counts,
        sort_cols,
        minutes_so_far=minutes * copies,
        timed_so_far=has_duration * copies,
    )
    # The running totals include every copy of a visit, so subtract the copies after this one.
    remaining_copies = copies - col("copy")
    running_avg = try_divide(
        col("minutes_so_far") - remaining_copies * minutes,
        col("timed_so_far") - remaining_copies * has_duration,
    )
    # Nearly all visits have few copies, so explode those in place to avoid a shuffle.
    small_fanout = running_totals.filter(copies <= _SMALL_FANOUT_THRESHOLD).withColumn(
        "copy", explode(sequence(lit(1), copies))
    )
    large_fanout = repeat_rows(
        running_totals.filter(copies > _SMALL_FANOUT_THRESHOLD), "copies", index="copy"
    )
    return small_fanout.unionByName(large_fanout).select(
        *sort_cols, running_avg.alias("running_avg")
    )
