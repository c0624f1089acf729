"""Test the physical plan properties that determine whether the jobs scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallymill.catalog import BATCH_JOBS
from tallymill.operators.joins import skew_join, add_group_aggregates
from tallymill.operators.ranking import get_top_n_per_group
from tallymill.operators.summaries import get_partition_sizes
from tallymill.plans.audience import cumulative
from tallymill.plans.bookstore.joins import join_customers
from tests.support import create_df, settings, write_lines

# Simulate large data: disable automatic broadcast joins and lower the AQE size and skew thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


def get_physical_plan(df):
    """Return the physical plan, which is the final AQE plan once `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def plain_join(rows, lookup, keys):
    return rows.join(lookup, keys)


@pytest.fixture
def hot_rows(spark):
    """Yield a skewed DataFrame in which a third of the rows share one key."""
    with settings(spark, LARGE_DATA_CONF):
        yield spark.range(60_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS x"
        )


@pytest.mark.parametrize("join, is_split", [(skew_join, True), (plain_join, False)])
def test_only_skew_join_splits_hot_key_between_aggregations_on_join_key(
    hot_rows, join, is_split
):
    joined = join(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    result = joined.groupBy("key").agg(F.max("x"), F.max("count"))
    result.collect()
    assert ("skew=true" in get_physical_plan(result)) == is_split


def test_group_aggregates_split_skewed_partition(hot_rows):
    result = add_group_aggregates(hot_rows, ["key"], size=count("*"))
    result.collect()
    assert "skew=true" in get_physical_plan(
        result
    ) and "Window" not in get_physical_plan(result)


def test_customer_join_splits_skewed_partition(spark, hot_rows):
    result = join_customers(
        hot_rows.toDF("customer_id", "price"), spark.range(60_000).toDF("cust_id")
    )
    result.collect()
    assert "skew=true" in get_physical_plan(result)


def test_top_n_per_group_applies_limit_before_shuffle(hot_rows):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(get_top_n_per_group(hot_rows, ["key"], ["x"], 10)),
    )


@pytest.mark.parametrize(
    "average", [cumulative.average_by_day, cumulative.average_by_visit]
)
def test_running_average_distributes_duplicate_visits_across_partitions(spark, average):
    visits = spark.range(4_000_000).selectExpr(
        "1L AS user_id", "'2025-01-01' AS visited_on", "9 AS time_spent"
    )
    sizes = get_partition_sizes(average(create_df(spark, [1], "id bigint"), visits))
    row_count, largest_share = sizes.agg(F.sum("row_count"), F.max("share")).first()
    assert row_count == 4_000_000 and largest_share < 0.3


@pytest.mark.parametrize(
    "job",
    [
        "defect_ledger",
        "order_totals",
        "query_parameter_usage",
        "movie_rating_summary",
        "engagement_by_age",
    ],
)
def test_raw_formats_are_parsed_without_python_udfs(spark, odd_data, job):
    assert "Python" not in get_physical_plan(BATCH_JOBS[job](spark, odd_data))


def test_each_order_line_is_parsed_once(spark, odd_data):
    assert (
        get_physical_plan(BATCH_JOBS["order_totals"](spark, odd_data)).count(
            "from_json("
        )
        == 1
    )


def test_text_udf_is_evaluated_once(spark, odd_data):
    assert (
        get_physical_plan(BATCH_JOBS["remove_char_runs_fully"](spark, odd_data)).count(
            "per_batch("
        )
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(BATCH_JOBS["genre_sales_by_year"](spark, odd_data))
    assert "ReadSchema: struct<purchase_year:int,book_isbn:string,price:int>" in plan
    assert "PushedFilters: [IsNotNull(purchase_year), IsNotNull(book_isbn)]" in plan


@pytest.mark.parametrize(
    "job, most",
    [("defect_ledger", 11), ("group_item_summary", 9), ("quality_stage_counts", 10)],
)
def test_shuffle_count_is_bounded_without_auto_broadcast(spark, odd_data, job, most):
    with settings(spark, LARGE_DATA_CONF):
        assert (
            get_physical_plan(BATCH_JOBS[job](spark, odd_data)).count("Exchange")
            <= most
        )


def test_visits_with_few_duplicates_are_not_repartitioned(spark, odd_data):
    regular_plan, _, skewed_plan = get_physical_plan(
        BATCH_JOBS["running_avg_rows"](spark, odd_data)
    ).partition("\n   +- ")
    assert (
        "REPARTITION_BY_NUM" in skewed_plan and "REPARTITION_BY_NUM" not in regular_plan
    )


@pytest.mark.parametrize(
    "job", ["explode_order_items", "explode_sales", "explode_production"]
)
def test_raw_files_are_read_once_for_results_and_rejects(spark, tmp_path, job):
    path = write_lines(tmp_path / "input", ["junk"])
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        plans.append(
            get_physical_plan(BATCH_JOBS[job](spark, path, str(tmp_path / "out")))
        )
    assert "".join(plans).count("FileScan text") == 1
