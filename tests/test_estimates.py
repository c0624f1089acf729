"""Compare approximate aggregation jobs with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import expr

from tallymill.catalog import BATCH_JOBS
from tallymill.plans.audience import active_users
from tallymill.plans.audience.expected_sql import EXACT_ACTIVE_USERS_SQL
from tallymill.plans.manufacturing.expected_sql import EXACT_CUSTOMER_REACH_SQL
from tallymill.plans.weblog import clients, health
from tallymill.plans.weblog.expected_sql import (
    EXACT_CLIENTS_PER_METHOD_SQL,
    REQUESTS_SQL,
)
from tests.support import connect_duckdb, collect_rows


@pytest.mark.parametrize(
    "job, sql, exact_columns",
    [
        ("approx_clients_per_method", EXACT_CLIENTS_PER_METHOD_SQL, 3),
        ("approx_active_users", EXACT_ACTIVE_USERS_SQL, 2),
        ("approx_customers_per_unit", EXACT_CUSTOMER_REACH_SQL, 2),
    ],
    ids=["clients", "users", "customers"],
)
def test_approx_distinct_counts_are_within_tolerance(
    spark, data_dir, job, sql, exact_columns
):
    actual, exact = (
        {row[:exact_columns]: row[exact_columns:] for row in rows}
        for rows in (
            collect_rows(BATCH_JOBS[job](spark, data_dir)),
            connect_duckdb(data_dir).execute(sql).fetchall(),
        )
    )
    assert actual == {
        key: pytest.approx(counts, rel=0.03) for key, counts in exact.items()
    }


def test_stored_daily_summaries_support_custom_windows(spark, odd_data, tmp_path):
    BATCH_JOBS["approx_active_users"](spark, odd_data, str(tmp_path))
    yearly_df = active_users.estimate_rolling_active_users(
        spark.read.parquet(f"{tmp_path}/daily_users"), [365]
    )
    assert [row.users_365d for row in yearly_df.orderBy("visit_day").collect()] == [
        1,
        2,
        3,
        3,
        4,
    ]


def test_rolling_active_users_are_deduplicated_across_days(spark):
    visits_df = spark.range(600_000).selectExpr(
        "id % 200000 + id div 200000 * 50000 AS user_id",
        "'2025-01-0' || (1 + id div 200000) AS visited_on",
    )
    actual_df = active_users.estimate_rolling_active_users(
        active_users.build_daily_summaries(visits_df)
    ).orderBy("visit_day")
    assert [row.users_7d for row in actual_df.collect()] == pytest.approx(
        [200_000, 250_000, 300_000], rel=0.03
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"""SELECT method, list(backend_seconds ORDER BY backend_seconds) FROM ({REQUESTS_SQL})
              WHERE backend_seconds IS NOT NULL GROUP BY method"""
    latencies = dict(connect_duckdb(data_dir).execute(sql).fetchall())
    actual = collect_rows(BATCH_JOBS["approx_latency_quantiles"](spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        method: len(values) for method, values in latencies.items()
    }
    for method, count, *estimates in actual:
        for quantile, estimate in zip(health.QUANTILES.values(), estimates):
            min_rank = bisect_left(latencies[method], estimate) + 1
            max_rank = bisect_right(latencies[method], estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_quantiles_with_single_hot_key(spark):
    requests_df = spark.range(500_000).selectExpr(
        "'m' AS method", "double(id * 7919 % 500000) AS backend_seconds"
    )
    (actual,) = collect_rows(health.estimate_latency_quantiles(requests_df))
    assert actual[2:] == pytest.approx((250_000, 475_000, 495_000), abs=1_000)


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    counts = dict(
        connect_duckdb(data_dir)
        .execute(f"SELECT client, count(*) FROM ({REQUESTS_SQL}) GROUP BY 1")
        .fetchall()
    )
    total = sum(counts.values())
    actual = collect_rows(BATCH_JOBS["approx_heavy_clients"](spark, data_dir))
    assert {row[0] for row in actual} >= {
        client for client in counts if counts[client] >= total / 100
    }
    for client, requests, total_requests in actual:
        assert total_requests == total and counts[client] >= total / 200
        assert requests == pytest.approx(counts[client], abs=total / 1000)


def test_heavy_hitters_with_more_clients_than_counters(spark):
    client = expr(
        "CASE WHEN id % 100 = 0 THEN 'edge' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END"
    )
    (actual,) = collect_rows(
        clients.find_heavy_hitter_clients(
            spark.range(400_000).select(client.alias("client")), 0.01
        )
    )
    assert actual == ("edge", pytest.approx(4_000, abs=400), 400_000)
