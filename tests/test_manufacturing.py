"""Test the quality reports on a dataset small enough to verify by hand."""

import pytest

from tallymill.plans.manufacturing import jobs, ledger, reports
from tallymill.sources.output import RejectedInputError
from tests.support import (
    Stop,
    assert_rows_equal,
    create_df,
    settings,
    patch_to_fail_after,
    write_lines,
    write_tables,
)

# Synthetic data; the last production log row and the last invoice are deliberately malformed.
TABLES = {
    "production_logs": [
        (
            "P1",
            "B1",
            '{"scissor":100,"paper":200,"rock":50}',
            '{"scissor":10,"paper":20,"rock":5}',
        ),
        ("P1", "B2", '{"rock":50}', '{"rock":0,"paper":0,"scissor":15}'),
        (
            "P2",
            "B3",
            '{"paper":40,"twine":10}',
            '{"scissor":0,"paper":0,"rock":0,"twine":9}',
        ),
        ("P3", "B4", '{"rock":1}', '{"rock":0}'),
    ],
    "invoices": [
        (1, "a01", '{"rock":4,"paper":6}', "B1"),
        (2, "a02", '{"scissor":3}', "B1"),
        (3, "b01", '{"rock":7}', "B2"),
        (4, "c01", '{"paper":2}', "B3"),
        (9, "a01", '{"rock":2,"paper":', "B1"),
    ],
    "complaints": [
        (1, "rock"),
        (1, "paper"),
        (3, "rock"),
        (3, "rock"),
        (2, "paper"),
        (9, "rock"),
    ],
}

EXPECTED_REPORT_LINES = {
    "report1": [
        "PRODUCTION_UNIT_ID,ITEMS,defect_percent",
        "P1,paper,13.0",
        "P1,rock,38.0",
        "P1,scissor,10.0",
        "P2,paper,0.0",
        "P2,twine,0.0",
    ],
    "report2": [
        "Customer_Group,Number_of_complaints,rocks_bought,paper_bought,scissor_bought",
        "a,2,4,6,3",
        "b,,7,,",
    ],
    "report3": ["PRODUCTION_UNIT_ID,percent_detected_defects_by_QA", "P1,67.57", "P2,"],
}


@pytest.fixture
def tsv_paths(tmp_path):
    return [
        write_lines(
            tmp_path / f"{name}.tsv", ("\t".join(map(str, row)) for row in table)
        )
        for name, table in TABLES.items()
    ]


def read_reports(output_dir):
    return [
        (file.parent.name, file.read_text().splitlines())
        for file in sorted(output_dir.rglob("*.csv"))
    ]


def test_quality_reports_end_to_end(spark, tsv_paths, tmp_path):
    result_df = jobs.quality_reports_run(spark, *tsv_paths, str(tmp_path / "out"))
    assert read_reports(tmp_path / "out") == list(EXPECTED_REPORT_LINES.items())
    assert_rows_equal(
        result_df.filter("position = 2"),
        [
            ("report1", 2, "P1", "rock", 38.0, None, None, None, None, None),
            ("report2", 2, None, None, None, "b", None, 7, None, None),
            ("report3", 2, "P2", None, None, None, None, None, None, None),
        ],
    )
    for name, reason in ("invoices", "bad_summary"), (
        "production_logs",
        "too_few_discards",
    ):
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/out/rejects/{name}"),
            [(*TABLES[name][-1], reason)],
        )


def test_rerun_after_failure_removes_partial_output(spark, tsv_paths, tmp_path):
    output_dir = tmp_path / "out"
    with patch_to_fail_after(reports, "write_csv", after_calls=1), pytest.raises(Stop):
        jobs.quality_reports_run(spark, *tsv_paths, str(output_dir))
    write_lines(
        output_dir / "report2" / "_temporary" / "0" / "part-00000.csv", ["half a rep"]
    )
    jobs.quality_reports_run(spark, *tsv_paths, str(output_dir))
    assert read_reports(output_dir) == list(EXPECTED_REPORT_LINES.items())
    assert {path.name for path in output_dir.iterdir()} == {
        *EXPECTED_REPORT_LINES,
        "rejects",
    }


def test_fail_on_rejects_writes_no_report(spark, tsv_paths, tmp_path):
    with pytest.raises(RejectedInputError):
        jobs.quality_reports_run(
            spark, *tsv_paths, str(tmp_path / "out"), fail_on_rejects=True
        )
    assert not read_reports(tmp_path / "out")


def test_each_report_can_be_written_independently(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **TABLES)
    for job in (
        jobs.defect_rate_report,
        jobs.customer_group_report,
        jobs.qa_detection_report,
    ):
        with pytest.raises(RejectedInputError):
            job(spark, data_dir, str(tmp_path / "refused"), fail_on_rejects=True)
        job(spark, data_dir, str(tmp_path / "out"))
    assert read_reports(tmp_path) == list(EXPECTED_REPORT_LINES.items())


def test_crlf_unmatched_quote_and_invalid_id_do_not_drop_valid_rows(spark, tmp_path):
    dirty_invoices = [
        (7, '"q', "{}", "B1"),
        *TABLES["invoices"][:4],
        ("x5", "a01", '{"rock":9}', "B1"),
    ]
    paths = [
        write_lines(
            tmp_path / name, ("\t".join(map(str, row)) for row in table), "\r\n"
        )
        for name, table in (TABLES | {"invoices": dirty_invoices}).items()
    ]
    jobs.quality_reports_run(spark, *paths, str(tmp_path / "out"))
    assert read_reports(tmp_path / "out") == list(EXPECTED_REPORT_LINES.items())
    rejects_df = spark.read.parquet(f"{tmp_path}/out/rejects/invoices")
    assert_rows_equal(rejects_df.select("reason"), [("bad_invoice_id: x5",)])


def test_reports_and_audits_accept_the_same_files_and_options(
    spark, tsv_paths, tmp_path
):
    output_dir = str(tmp_path / "out")
    file_options = {"tsv_files": [f"{name}.tsv" for name in TABLES]}
    discard_options = {"discard_order": ["rock", "paper"]}
    product_options = {"products": ["paper", "twine"], "count_from_item": "rock"}
    combined_df = jobs.quality_reports_run(
        spark,
        *tsv_paths,
        output_dir,
        in_parts=True,
        **discard_options,
        **product_options,
    )
    rates_df = jobs.defect_rate_report(
        spark, str(tmp_path), **file_options, **discard_options
    )
    expected = [("P1", "rock", 28.0), ("P3", "rock", 0.0)]
    assert_rows_equal(rates_df.filter("items = 'rock'"), expected)
    assert_rows_equal(
        combined_df.filter("items = 'rock'").select("position", "percentage"),
        [(2, 28.0), (6, 0.0)],
    )
    detection_df = jobs.qa_detection_report(
        spark, str(tmp_path), **file_options, **discard_options
    )
    assert_rows_equal(
        detection_df, [("P1", round(100 * 30 / 54, 2)), ("P2", None), ("P3", None)]
    )
    groups_df = jobs.customer_group_report(
        spark, str(tmp_path), **file_options, **product_options
    )
    assert (
        groups_df.columns[2:]
        == combined_df.columns[-2:]
        == ["paper_bought", "twine_bought"]
    )
    assert_rows_equal(groups_df, [("a", 2, 6, None), ("b", 2, None, None)])
    counts_df = jobs.quality_stage_counts(
        spark, str(tmp_path), **file_options, **discard_options
    )
    assert_rows_equal(
        counts_df, [(6, 3, 6, 7, 3, rates_df.count(), detection_df.count())]
    )
    assert_rows_equal(
        jobs.quality_reconciliation_run(
            spark, *tsv_paths, output_dir, **discard_options, **product_options
        ),
        [
            ("rock", 101, 5, 10, 11, 0, 3, 3, 18, 0, 18),
            ("paper", 240, 20, 20, 8, 6, 1, 1, 6, 0, 6),
            ("scissor", 100, 25, 0, 3, 0, 0, 0, 0, 0, 0),
            ("twine", 10, 9, 0, 0, 0, 0, 0, 0, 0, 0),
        ],
    )


@pytest.mark.parametrize(
    "job, inputs",
    [
        (jobs.explode_production, [0]),
        (jobs.explode_sales, [1]),
        (jobs.quality_reconciliation_run, [0, 1, 2]),
    ],
)
def test_fail_on_rejects_writes_no_table(spark, tsv_paths, tmp_path, job, inputs):
    with pytest.raises(RejectedInputError):
        job(
            spark,
            *(tsv_paths[n] for n in inputs),
            str(tmp_path / "out"),
            fail_on_rejects=True,
        )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["rejects"]


def test_exploded_line_items_are_written_to_parquet(spark, tsv_paths, tmp_path):
    jobs.explode_production(spark, tsv_paths[0], str(tmp_path / "out"))
    jobs.explode_sales(spark, tsv_paths[1], str(tmp_path / "out"))
    production_df, sales_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}_lines")
        for name in ("production", "sale")
    )
    assert_rows_equal(
        production_df.filter("batch_id = 'B2'"), [("P1", "B2", "rock", 50, 15)]
    )
    assert_rows_equal(
        sales_df.filter("customer_id = 'a01'"),
        [(1, "a01", "rock", 4, "B1"), (1, "a01", "paper", 6, "B1")],
    )


def test_complaints_can_be_reported_for_groups_without_paper_purchases(spark):
    invoices_df, complaints_df = (
        create_df(spark, TABLES[name], name) for name in ("invoices", "complaints")
    )
    items_df = reports.summarize_group_items(
        invoices_df, ledger.match_sales_to_complaints(invoices_df, complaints_df)
    )
    expected = [("a", 2, 4, 6, 3), ("b", 2, 7, None, None)]
    assert_rows_equal(
        reports.build_customer_group_report(items_df, count_from_item=None), expected
    )


def test_pivot_has_complaint_and_purchase_totals_per_item(spark, tmp_path):
    pivot_df = jobs.group_item_pivot(spark, write_tables(tmp_path, **TABLES))
    assert pivot_df.columns[:3] == [
        "customer_group",
        "paper_number_of_complaints",
        "paper_item_bought",
    ]
    assert_rows_equal(
        pivot_df, [("a", 2, 6, 2, 4, 2, 3), ("b", None, None, 2, 7, None, None)]
    )


def test_explicit_items_bypass_pivot_max_values(spark, tmp_path):
    with settings(spark, {"spark.sql.pivotMaxValues": 1}):
        pivot_df = jobs.group_item_pivot(
            spark, write_tables(tmp_path, **TABLES), ["rock", "twine"]
        )
        assert_rows_equal(pivot_df, [("a", 2, 4, None, None), ("b", 2, 7, None, None)])


def test_defect_costs_use_supplied_prices(spark, tmp_path):
    costs_df = jobs.defect_cost_inline_prices(
        spark, write_tables(tmp_path, **TABLES), [("rock", 2)]
    )
    assert_rows_equal(costs_df, [("P1", 40, 36)])
