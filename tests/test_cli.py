"""Tests for the command-line interface."""

import pytest

from tallymill.catalog import BATCH_JOBS, STORED_JOBS
from tallymill.cli import main
from tallymill.plans.manufacturing.expected_sql import DEFECT_RATES_SQL
from tallymill.sources.files import write_table, write_tsv
from tallymill.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows_equal, write_lines


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {*BATCH_JOBS, *STORED_JOBS} <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "job, options, expected",
    [
        (
            "running_avg_range",
            ["--user-ids", "3", "4"],
            [("2024-12-31", None), ("2025/01/07", 3.0)],
        ),
        ("defect_cost_inline_prices", ["--prices", '["", 7]'], [("", 0, 7)]),
        (
            "sql_over_views",
            ["--statement", "SELECT count(ISBN) AS n FROM books", "--tables", "books"],
            [(4,)],
        ),
        (
            "customer_purchase_addresses",
            [
                "--columns",
                "customer.cust_id || book.isbn || address.customer_key < 'D' AS early",
            ],
            [(True,)] * 23,
        ),
    ],
    ids=["numbers", "literal rows", "statement", "expressions"],
)
def test_options_are_passed_to_job(spark, odd_data, tmp_path, job, options, expected):
    assert main([job, odd_data, "--save", f"{tmp_path}/result", *options]) == 0
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), expected)


def test_rejected_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    path = write_lines(tmp_path / "ratings", ["junk"])
    assert (
        main(
            [
                "rating_histogram",
                path,
                "--output-dir",
                str(tmp_path),
                "--fail-on-rejects",
            ]
        )
        == 1
    )
    assert "junk" in capsys.readouterr().err


def test_job_that_writes_files_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        main(["defect_rate_report", "data"])
    assert "required: --output-dir" in capsys.readouterr().err


def test_stored_job_ingests_new_files_incrementally(spark, tmp_path):
    command = [
        "stream_user_time_spent",
        f"{tmp_path}/landing",
        f"{tmp_path}/store",
        "--rows-per-file",
        "2",
    ]
    for minutes in (10, 20):
        write_lines(
            tmp_path / "landing" / f"{minutes}.tsv", [f"1\t2025-01-01\t{minutes}"]
        )
        assert main(command) == 0
    users_df = STORED_JOBS["stream_user_time_spent"](spark, f"{tmp_path}/store").read()
    assert_rows_equal(
        users_df.select("user_id", "visits", "avg_time_spent"), [(1, 2, 15.0)]
    )


@pytest.mark.parametrize("options", [["--parquet"], []], ids=["parquet", "tsv"])
def test_streaming_job_on_full_inputs_matches_reference_sql(
    spark, odd_data, tmp_path, options
):
    input_dirs = {
        name: f"{tmp_path}/{name}" for name in STORED_JOBS["stream_defect_rates"].inputs
    }
    write = write_table if "--parquet" in options else write_tsv
    for name, input_dir in input_dirs.items():
        write(read_table(spark, odd_data, name), input_dir)
    path_args = [
        *input_dirs.values(),
        f"{tmp_path}/store",
        "--save",
        f"{tmp_path}/result",
    ]
    assert main(["stream_defect_rates", *path_args, *options]) == 0
    rates_df = spark.read.parquet(f"{tmp_path}/result").drop("complaints_by_cust")
    assert_matches_sql(
        rates_df.withColumnRenamed("item", "items"), DEFECT_RATES_SQL, odd_data
    )
