"""Test jobs that read text files, using synthetic input with some deliberately malformed lines."""

import pytest

from tallymill.plans.audience.jobs import teenagers_from_csv
from tallymill.plans.orders.items import validate_orders, order_items
from tallymill.plans.orders.jobs import (
    explode_order_items,
    explode_order_items_strict,
    order_feed_schema,
    read_orders,
)
from tallymill.plans.ratings.jobs import rating_histogram
from tallymill.plans.weblog.jobs import api_method_share
from tallymill.sources.output import RejectedInputError
from tests.odd_rows import make_log_line, make_order_line
from tests.support import assert_rows_equal, write_lines


def read_rejects(spark, output_dir, name):
    return spark.read.parquet(f"{output_dir}/rejects/{name}")


def test_method_shares_use_total_line_count_and_sort_descending(spark, tmp_path):
    urls = [
        *["/v1/get.json?id=1"] * 3,
        "/v2/get.json?",
        "/get.xml?a",
        *["/list.v2.json?p=/1"] * 2,
        "/health",
    ]
    path = write_lines(
        tmp_path / "log", [*(make_log_line(url=url) for url in urls), ""]
    )
    expected = [("get", 4, 50.0), ("list", 2, 25.0), ("get", 1, 12.5)]
    assert_rows_equal(
        api_method_share(spark, path, str(tmp_path)), expected, ordered=True
    )
    assert_rows_equal(read_rejects(spark, tmp_path, "access_log"), [("", "short")])


def test_rating_histogram_keeps_raw_strings_and_sorts_by_ascending_count(
    spark, tmp_path
):
    lines = [f"1\t1\t{stars}\t0" for stars in ("5", "5", "5", "1", "1", " 1", "")]
    path = write_lines(tmp_path / "ratings", [*lines, "1\t1\t\t"])
    expected = [("", 1), (" 1", 1), ("1", 2), ("5", 3)]
    assert_rows_equal(
        rating_histogram(spark, path, str(tmp_path)), expected, ordered=True
    )
    assert_rows_equal(
        read_rejects(spark, tmp_path, "rating_lines"), [("1\t1\t\t", "short")]
    )


def test_age_bounds_are_inclusive_and_people_view_is_registered(spark, tmp_path):
    lines = ["1,Ana,12,1", "2,,013,2", '3,"Bo",19,3,x', "4,Cy,20,4", "5,Di, 15,5"]
    path = write_lines(tmp_path / "people.csv", lines, "\r\n")
    teenagers_df = teenagers_from_csv(
        spark, path, view="everyone", output_dir=str(tmp_path)
    )
    assert_rows_equal(teenagers_df, [(2, "", 13, 2), (3, '"Bo"', 19, 3)])
    assert_rows_equal(spark.sql("SELECT sum(num_friends) FROM everyone"), [(10,)])
    assert_rows_equal(
        read_rejects(spark, tmp_path, "people_lines"), [(lines[-1], "invalid")]
    )
    assert_rows_equal(teenagers_from_csv(spark, path, 20, 30), [(4, "Cy", 20, 4)])


def test_missing_keys_are_defaulted_in_lenient_mode_and_rejected_in_strict_mode(
    spark, tmp_path
):
    sparse_line = make_order_line("sparse", "[{ProductId=p2,Colour=red},{}]")
    path = write_lines(
        tmp_path / "orders",
        [make_order_line(7), make_order_line("none", None), sparse_line, "{"],
    )
    valid_rows = [
        ("s1", "7", "p1", 80.5, 10.0, 100.0, "M", 5.0, 4.5, 2),
        ("s1", "none", None, 0.0, 0.0, 0.0, None, 0.0, 0.0, None),
    ]
    assert_rows_equal(
        explode_order_items(spark, path),
        [*valid_rows, ("s1", "sparse", "p2", 0.0, 0.0, 0.0, "", 0.0, 0.0, 0)],
    )
    assert_rows_equal(
        explode_order_items_strict(spark, path, str(tmp_path)), valid_rows
    )
    assert_rows_equal(
        read_rejects(spark, tmp_path, "order_feed"),
        [(sparse_line, "missing_key"), ("{", "not_json")],
    )


def test_feed_schema(spark, tmp_path):
    lines = [
        '{"a":1,"b":1,"c":1,"d":null,"A":[]}',
        '{"a":"","b":0.5,"c":"1","e":{}}',
        '{"x":1} y',
    ]
    expected = [
        ("a", "long", 2),
        ("b", "double", 2),
        ("c", "string", 2),
        ("d", "string", 0),
        ("e", "struct", 1),
        ("A", "array", 1),
    ]
    assert_rows_equal(
        order_feed_schema(spark, write_lines(tmp_path / "orders", lines)), expected
    )


def test_reads_orders_with_inferred_or_explicit_schema(spark, tmp_path):
    path = write_lines(
        tmp_path / "orders", [make_order_line(Fee=1), make_order_line(Fee=2.5)]
    )
    assert dict(read_orders(spark, path).dtypes)["Fee"] == "double"
    assert_rows_equal(
        read_orders(spark, path, "Fee string").select("Fee"), [("1",), ("2.5",)]
    )
    for schema in "infer", "OrderId long, ListOfProduct string, Fee double":
        items_df = explode_order_items(spark, path, schema=schema, keep=["Fee"])
        assert_rows_equal(
            items_df.select("order_id", "product_id", "Fee"),
            [("o1", "p1", 1.0), ("o1", "p1", 2.5)],
        )
    assert order_items(validate_orders(read_orders(spark, path))).count() == 2


def test_read_orders_preserves_all_fields_and_corrupt_records(spark, tmp_path):
    valid_lines = [
        '{"OrderId":1.50,"orderid":2}',
        '{"orderid":3,"line":true,"a.b":[1e3],"Zone":{"x":"y"}}',
    ]
    corrupt_lines = ['{"OrderId":"a"} junk', '[{"OrderId":"a"},{"OrderId":"b"}]', ""]
    orders_df = read_orders(
        spark, write_lines(tmp_path / "orders", valid_lines + corrupt_lines)
    )
    assert orders_df.columns == [
        "OrderId",
        "Zone",
        "a_b",
        "line_2",
        "orderid_2",
        "line",
        "_corrupt_record",
    ]
    assert_rows_equal(
        orders_df,
        [
            ("1.50", None, None, None, 2, valid_lines[0], None),
            (None, '{"x":"y"}', "[1e3]", True, 3, valid_lines[1], None),
            *((*[None] * 5, line, line) for line in corrupt_lines),
        ],
    )
    assert orders_df.filter("_corrupt_record IS NOT NULL").count() == 3


@pytest.mark.parametrize("split", [explode_order_items, explode_order_items_strict])
def test_numeric_order_ids_keep_original_formatting(spark, tmp_path, split):
    ids = ["1.50", "1.5", "1e3", "12345678.25", '[1.50,{"a":"2.0"}]']
    path = write_lines(
        tmp_path / "orders", [f'{{"OrderId": {order_id} }}' for order_id in ids]
    )
    assert_rows_equal(
        split(spark, path).select("order_id"), [(order_id,) for order_id in ids]
    )


@pytest.mark.parametrize(
    "job",
    [
        api_method_share,
        rating_histogram,
        teenagers_from_csv,
        explode_order_items,
        explode_order_items_strict,
    ],
)
def test_fail_on_rejects_raises_for_malformed_line(spark, tmp_path, job):
    with pytest.raises(RejectedInputError, match="junk"):
        job(spark, write_lines(tmp_path / "input", ["junk"]), fail_on_rejects=True)
