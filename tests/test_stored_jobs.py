"""Test that incremental and streaming jobs match a single batch run, however the rows arrive."""

import datetime as dt
import os
import random
import time
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, window

from tallymill.catalog import STORED_JOBS
from tallymill.functions.measures import percent
from tallymill.incremental.manufacturing import StoredDefectLedger
from tallymill.incremental.orders import (
    StoredChannelSales,
    StoredOrderHistory,
    StoredOrderItems,
)
from tallymill.plans.audience import visits
from tallymill.plans.manufacturing import ledger, reports
from tallymill.plans.manufacturing.lines import sale_lines
from tallymill.plans.orders import expected_sql, items, versions
from tallymill.plans.ratings import lines as ratings
from tallymill.plans.weblog import usage
from tallymill.plans.weblog.entries import requests
from tallymill.sources import stored
from tallymill.sources.files import stream_input, write_tsv
from tallymill.sources.output import RejectedInputError
from tests.odd_rows import TABLES, make_order_line, make_product, make_product_list
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    create_df,
    collect_rows,
    settings,
    patch_to_fail_after,
    write_lines,
    write_tables,
)


def daily_shares(log):
    totals_df = requests(log).withColumn(
        "total", F.count("*").over(Window.partitionBy("request_day"))
    )
    grouped_calls = totals_df.filter("url LIKE '%?%'").groupBy(
        "request_day", "endpoint", "method"
    )
    return grouped_calls.agg(F.count("*"), percent(F.count("*"), F.max("total")))


def traffic_windows(log):
    windows = requests(log.distinct()).groupBy(
        window("request_time", "5 minutes").start, "balancer"
    )
    return windows.agg(
        F.count("*"),
        expr("count_if(status div 100 = 5)"),
        expr("nvl(sum(sent_bytes), 0)"),
    )


def daily_running_average(site_visits):
    return (
        visits.filter_dated_visits(site_visits)
        .selectExpr(
            "visit_day",
            "count(*) OVER (PARTITION BY visit_day)",
            "avg(time_spent) OVER (ORDER BY visit_day)",
        )
        .distinct()
    )


def user_time_spent(site_visits):
    day = visits.visit_day()
    visits_by_user = site_visits.dropna(subset=["user_id"]).groupBy("user_id")
    return visits_by_user.agg(F.count("*"), avg("time_spent"), F.min(day), F.max(day))


def defect_rates(*tables):
    return ledger.defect_ledger(*tables).select(
        *ledger.UNIT_ITEM_KEYS, "complaints_by_cust", reports.defect_percent()
    )


def complaint_matches(invoices, complaints):
    matches = sale_lines(invoices).join(
        complaints.toDF("invoice_id", "item"), ["invoice_id", "item"]
    )
    return matches.select("invoice_id", "item", "customer_id", "batch_id", "quantity")


BATCH_EQUIVALENTS = {
    "access_log_load": requests,
    "api_daily_share_refresh": daily_shares,
    "ratings_upsert": lambda lines: ratings.latest_ratings(ratings.ratings(lines)),
    "order_items_upsert": versions.current_items,
    "defect_ledger_incremental": ledger.defect_ledger,
    "running_avg_backfill": daily_running_average,
    "stream_api_method_share": lambda log: usage.endpoint_shares(
        usage.count_by_endpoint(log)
    ),
    "stream_traffic_windows": traffic_windows,
    "stream_rating_histogram": ratings.star_counts,
    "stream_order_items": lambda lines: items.order_items(items.validate_orders(lines)),
    "stream_defect_rates": defect_rates,
    "stream_complaint_matches": complaint_matches,
    "stream_user_time_spent": user_time_spent,
}
SQL_EQUIVALENTS = {
    "channel_sales_refresh": expected_sql.CHANNEL_SALES_SQL,
    "order_change_history": expected_sql.ORDER_HISTORY_SQL,
}

# Number of edge-case rows that each job quarantines, by input table.
EXPECTED_REJECT_COUNTS = {
    "access_log_load": {"access_log": 5},
    "ratings_upsert": {"rating_lines": 9},
    "order_items_upsert": {"order_feed": 8},
    "defect_ledger_incremental": {"production_logs": 3, "invoices": 2},
    "running_avg_backfill": {"site_visits": 7},
    "stream_order_items": {"order_feed": 7},
    "api_daily_share_refresh": {"access_log": 5},
    "stream_traffic_windows": {"access_log": 5},
    "channel_sales_refresh": {"order_feed": 8},
    "order_change_history": {"order_feed": 8},
    "stream_defect_rates": {"production_logs": 3, "invoices": 2},
    "stream_complaint_matches": {"invoices": 2},
}


class IncrementalLoads:
    """Test harness that randomly splits a job's edge-case input rows into three file loads."""

    def __init__(self, spark, name, folder):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.job_type = STORED_JOBS[name]
        self.streamed = [
            table
            for table in self.job_type.inputs
            if table not in self.job_type.complete_inputs
        ]

    def deliver(self, load_id):
        for table in self.streamed:
            shuffled = random.Random(table).sample(TABLES[table], len(TABLES[table]))
            df = create_df(self.spark, shuffled[load_id::3], table).coalesce(1)
            if df.columns == ["line"]:
                df.write.mode("append").text(f"{self.folder}/{table}")
            else:
                write_tsv(df, f"{self.folder}/{table}", "append")

    def job(self):
        return self.job_type(self.spark, f"{self.folder}/store")

    def tables(self):
        return [
            (
                stream_input(
                    self.spark, table, f"{self.folder}/{table}", files_per_batch=1
                )
                if table in self.streamed
                else create_df(self.spark, TABLES[table], table)
            )
            for table in self.job_type.inputs
        ]

    def run(self):
        return self.job().catch_up(*self.tables())

    def expected(self):
        if self.name in SQL_EQUIVALENTS:
            connection = connect_duckdb(write_tables(self.folder / "whole", **TABLES))
            return connection.execute(SQL_EQUIVALENTS[self.name]).fetchall()
        full_inputs = (
            create_df(self.spark, TABLES[table], table)
            for table in self.job_type.inputs
        )
        return collect_rows(BATCH_EQUIVALENTS[self.name](*full_inputs))


@pytest.mark.parametrize("name", STORED_JOBS)
def test_restart_and_batch_replay_are_idempotent(spark, tmp_path, name):
    loads = IncrementalLoads(spark, name, tmp_path)
    loads.deliver(0)
    loads.deliver(1)
    loads.run()
    # Simulate a crash between a batch's last write and its commit log entry.
    commit_files = [*tmp_path.glob("store/progress/commits/*1*")]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    loads.deliver(2)
    assert_rows_equal(loads.run(), loads.expected())
    for table, count in EXPECTED_REJECT_COUNTS.get(name, {}).items():
        assert spark.read.parquet(f"{tmp_path}/store/rejects/{table}").count() == count


@pytest.mark.parametrize(
    "name, tables_written",
    [
        ("defect_ledger_incremental", 6),
        ("defect_ledger_incremental", 9),
        ("stream_traffic_windows", 3),
        ("running_avg_backfill", 1),
        ("channel_sales_refresh", 3),
    ],
)
def test_job_recovers_from_mid_load_crash(spark, tmp_path, name, tables_written):
    loads = IncrementalLoads(spark, name, tmp_path)
    for load_id in (2, 1, 0):
        loads.deliver(load_id)
    with patch_to_fail_after(stored, "publish", tables_written):
        with pytest.raises(StreamingQueryException, match="Stop"):
            loads.run()
    assert_rows_equal(loads.run(), loads.expected())


@pytest.mark.parametrize("name", EXPECTED_REJECT_COUNTS)
def test_fail_on_rejects_raises_before_writing_results(spark, tmp_path, name):
    job = STORED_JOBS[name](spark, str(tmp_path), fail_on_rejects=True)
    tables = [
        create_df(spark, TABLES[table], table)
        for table in job.complete_inputs or job.inputs
    ]
    with pytest.raises(RejectedInputError):
        job.prepare(*tables) if job.complete_inputs else job.apply(0, *tables)
    assert job.read().isEmpty()


def make_input_rows(ids):
    """Return synthetic rows by input table, with an invoice, a batch and a user for each ID."""
    return {
        "production_logs": [
            (f"P{n:04}", f"B{n:04}", '{"twine": 9}', "{}") for n in ids
        ],
        "invoices": [(n, "a", '{"twine": 3}', f"B{n:04}") for n in ids],
        "complaints": [(n, "twine") for n in ids],
        "rating_lines": [f"{n}\t1\t5\t0" for n in ids],
        "site_visits": [(n, "2025-01-01", 1) for n in ids],
    }


@pytest.mark.parametrize(
    "name, measure, expected",
    [
        ("ratings_upsert", "count(*)", 201),
        ("stream_user_time_spent", "sum(visits)", 202),
        ("stream_complaint_matches", "count(*)", 201),
        ("stream_defect_rates", "sum(complaints_by_cust)", 603),
        ("defect_ledger_incremental", "sum(complaints_by_cust)", 603),
    ],
)
def test_small_load_skips_most_existing_files(spark, tmp_path, name, measure, expected):
    job = STORED_JOBS[name](spark, str(tmp_path), rows_per_file=20)
    streamed_inputs = [
        table for table in job.inputs if table not in job.complete_inputs
    ]
    if job.complete_inputs:
        job.prepare(
            *(
                create_df(spark, make_input_rows(range(200))[t], t)
                for t in job.complete_inputs
            )
        )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": 1, "spark.sql.leafNodeDefaultParallelism": 1},
    ):
        for load_id in range(20):
            new_rows = make_input_rows(range(10 * load_id, 10 * load_id + 10))
            job.apply(
                load_id,
                *(
                    create_df(spark, new_rows[table], table)
                    for table in streamed_inputs
                ),
            )

    existing_files = set(tmp_path.glob("*/load-*/*.parquet"))
    late_rows = make_input_rows([3, 9999]) | {"production_logs": [], "invoices": []}
    with mock.patch.object(stored, "_scan", wraps=stored._scan) as scan:
        job.apply(
            20,
            *(create_df(spark, late_rows[table], table) for table in streamed_inputs),
        )
    scanned_files = {path for call in scan.call_args_list for path in call.args[1]}
    new_files = set(tmp_path.glob("*/load-*/*.parquet")) - existing_files
    assert len(scanned_files) < len(existing_files) / 5 and all(
        file.exists() for file in existing_files
    )
    assert sum(pq.read_metadata(file).num_rows for file in new_files) <= 4
    assert_rows_equal(job.read().selectExpr(measure), [(expected,)])


@pytest.mark.parametrize("name", STORED_JOBS)
def test_new_store_is_empty(spark, tmp_path, name):
    assert STORED_JOBS[name](spark, str(tmp_path)).read().isEmpty()


def test_requests_are_partitioned_by_day(spark, tmp_path):
    loads = IncrementalLoads(spark, "access_log_load", tmp_path)
    for load_id in range(3):
        loads.deliver(load_id)
    assert loads.run().count() == loads.run().count() == 11
    partitions = {path.name for path in tmp_path.glob("store/requests/request_day=*")}
    assert partitions == {
        f"request_day={day}" for day in ("1969-12-31", "2025-03-03", "2025-03-04")
    }


def test_uncommitted_batch_files_are_ignored(spark, tmp_path):
    loads = IncrementalLoads(spark, "stream_order_items", tmp_path)
    loads.deliver(0)
    committed_rows = collect_rows(loads.run())
    (committed_file,) = tmp_path.glob("store/order_items/*/*.parquet")
    committed_file.with_name("part-left-by-a-stop.parquet").write_bytes(
        committed_file.read_bytes()
    )
    assert_rows_equal(loads.job().read(), committed_rows)


def test_late_file_with_old_modification_time_is_loaded(spark, tmp_path):
    loads = IncrementalLoads(spark, "stream_rating_histogram", tmp_path)
    write_lines(tmp_path / "rating_lines" / "new.txt", ["1\t1\t5\t0"])
    loads.run()
    os.utime(
        write_lines(tmp_path / "rating_lines" / "old.txt", ["2\t1\t5\t0"]), (1e9, 1e9)
    )
    assert_rows_equal(loads.run(), [("5", 2)])


def test_running_stream_ingests_new_files(spark, tmp_path):
    loads = IncrementalLoads(spark, "stream_rating_histogram", tmp_path)
    loads.deliver(0)
    query = loads.job().start(*loads.tables(), every="100 milliseconds")
    try:
        for load_id in (1, 2):
            query.processAllAvailable()
            loads.deliver(load_id)
            time.sleep(0.3)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(loads.job().read(), loads.expected())


def test_complaint_is_counted_after_late_invoice_and_production_log_arrive(
    spark, tmp_path
):
    job = StoredDefectLedger(spark, str(tmp_path))

    def load_and_read_complaints(load_id, **new_rows):
        job.apply(
            load_id,
            *(create_df(spark, new_rows.get(table, []), table) for table in job.inputs),
        )
        return dict(
            collect_rows(job.read().select("production_unit_id", "complaints_by_cust"))
        )

    batch_fields = ("B1", '{"twine": 10}', "{}")
    assert load_and_read_complaints(0, complaints=[(1, "twine")]) == {}
    assert load_and_read_complaints(1, invoices=[(1, "a", '{"twine": 3}', "B1")]) == {}
    assert load_and_read_complaints(2, production_logs=[(None, *batch_fields)]) == {
        None: 3
    }
    assert load_and_read_complaints(
        3, production_logs=[(None, *batch_fields), ("P2", *batch_fields)]
    ) == {None: 3, "P2": 3}


def test_upsert_removes_products_from_older_order_versions(spark, tmp_path):
    job = StoredOrderItems(spark, str(tmp_path))

    def load_and_read_products(load_id, products, day):
        job.apply(
            load_id,
            create_df(
                spark, [make_order_line("o", products, f"2025-03-0{day}")], "order_feed"
            ),
        )
        return sorted(collect_rows(job.read().select("position", "product_id")))

    two_products = make_product_list(make_product("a"), make_product("b"))
    assert load_and_read_products(0, two_products, day=2) == [(1, "a"), (2, "b")]
    assert load_and_read_products(1, make_product_list(make_product("c")), day=3) == [
        (1, "c")
    ]
    assert load_and_read_products(2, "[]", day=4) == [(1, "c")]
    assert load_and_read_products(3, "[{},{}]", day=5) == []
    assert load_and_read_products(4, two_products, day=1) == []


def test_inserting_new_orders_preserves_existing_files(spark, tmp_path):
    job = StoredOrderItems(spark, str(tmp_path))
    job.apply(
        0, create_df(spark, [make_order_line("a"), make_order_line("c")], "order_feed")
    )
    existing_files = set(tmp_path.glob("orders/*/*.parquet"))
    job.apply(1, create_df(spark, [make_order_line("b")], "order_feed"))
    assert existing_files and existing_files < set(tmp_path.glob("orders/*/*.parquet"))
    assert job.read().count() == 3


@pytest.mark.parametrize("name", ["stream_order_items", "order_items_upsert"])
def test_numeric_order_ids_are_preserved_verbatim(spark, tmp_path, name):
    ids = ["1.50", "1.5", "1e3", "12345678.25", "-0"]
    job = STORED_JOBS[name](spark, str(tmp_path))
    job.apply(
        0,
        create_df(
            spark, [f'{{"OrderId": {order_id}}}' for order_id in ids], "order_feed"
        ),
    )
    assert_rows_equal(job.read().select("order_id"), [(order_id,) for order_id in ids])


@pytest.mark.parametrize(
    "options", [{}, {"schema": "infer"}], ids=["declared", "inferred"]
)
def test_updated_order_retracts_its_previous_sales(spark, tmp_path, options):
    job = StoredChannelSales(spark, str(tmp_path), **options)

    def load_and_read_sales(load_id, *orders):
        lines = [
            make_order_line(
                order_id,
                make_product_list(make_product(price=price)),
                f"2025-03-0{day}T08:00:00Z",
                **extra_fields,
            )
            for order_id, price, day, extra_fields in orders
        ]
        job.apply(load_id, create_df(spark, lines, "order_feed"))
        return job.read()

    first_day = dt.date(2025, 3, 1)
    second_day = dt.date(2025, 3, 2)
    load_and_read_sales(0, ("a", "0.25", 1, {}), ("b", "9" * 20, 1, {}))
    assert_rows_equal(
        load_and_read_sales(1, ("b", "3", 2, {"Channel": "app", "ShippingFee": 4.5})),
        [(first_day, None, 1, 2, 0.5, 0.0), (second_day, "app", 1, 2, 6.0, 4.5)],
    )
    assert_rows_equal(
        load_and_read_sales(
            2,
            ("a", "1", 2, {"Channel": "app", "ShippingFee": "free"}),
            ("b", "7", 1, {}),
        ),
        [(second_day, "app", 2, 4, 8.0, 4.5)],
    )


def test_late_version_is_inserted_into_history_in_order(spark, tmp_path):
    job = StoredOrderHistory(spark, str(tmp_path))
    baskets = {"1": {"a": 2}, "3": {"a": 1, "b": 4}, "2": {"b": 1}}
    for load_id, (sent_at, basket) in enumerate(baskets.items()):
        products = make_product_list(
            *(make_product(name, quantity=count) for name, count in basket.items())
        )
        job.apply(
            load_id,
            create_df(spark, [make_order_line("o", products, sent_at)], "order_feed"),
        )
    assert_rows_equal(
        job.read(),
        [
            ("o", 1, "1", "2", False, 2, 2, 0),
            ("o", 2, "2", "3", False, 1, 1, 2),
            ("o", 3, "3", None, True, 5, 4, 0),
        ],
    )
