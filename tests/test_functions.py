"""Compare column functions with brute-force reference implementations on fuzzed input."""

import datetime as dt
import json
import random
from itertools import product as combinations

import pytest
from pyspark.sql.functions import array, col, struct, transform, when

from tallymill.functions import characters, fields, item_maps, json_lines, times, urls
from tallymill.functions.measures import percent
from tallymill.plans.orders import items
from tests import brute_force
from tests.odd_rows import make_order_line, make_product, make_product_list
from tests.support import assert_rows_equal, create_df, collect_rows, settings


def fuzz_strings(seeds, fragments, count=3000):
    """Return the seed strings plus random mutations that insert fragments or delete characters."""
    rng = random.Random(7)
    texts = set(seeds)
    while len(texts) < count:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *fragments])
                + text[position + rng.randint(0, 2) :]
            )
        texts.add(text)
    return sorted(texts)


def apply_to_texts(spark, texts, column_fn):
    """Apply a column function to each string and return a dict mapping input to result."""
    return dict(
        collect_rows(
            create_df(spark, texts, "text string").select(
                "text", column_fn(col("text"))
            )
        )
    )


@pytest.mark.parametrize(
    "bits, pattern",
    [(32, fields.INTEGER_PATTERN), (64, fields.LONG_PATTERN)],
    ids=["int", "long"],
)
def test_integer_patterns_match_only_in_range_values(spark, bits, pattern):
    limit = 2 ** (bits - 1)
    seeds = [
        str(sign * (limit + offset)) for sign in (1, -1) for offset in (-1, 0, 1)
    ] + ["0", "+007"]
    texts = fuzz_strings(seeds, [*"0123456789+-. \n٣"])
    actual = apply_to_texts(spark, texts, lambda text: fields.matches(text, pattern))
    assert actual == {
        text: brute_force.whole_number(text, bits) is not None for text in texts
    }


def test_parse_decimal_accepts_only_plain_notation(spark):
    texts = fuzz_strings(["1.5", "-20", "+0.25", "NaN"], [*"019+-.eEd "], 500)
    assert apply_to_texts(spark, texts, fields.parse_decimal) == {
        t: brute_force.decimal(t) for t in texts
    }


@pytest.mark.parametrize("separator", [" ", "\t", ",", "|"])
def test_has_fields_ignores_trailing_empty_fields(spark, separator):
    lines = [
        "".join(parts)
        for size in range(7)
        for parts in combinations(["x", separator], repeat=size)
    ]
    counts = range(1, 5)
    actual = apply_to_texts(
        spark,
        lines,
        lambda line: array(*(fields.has_fields(line, separator, n) for n in counts)),
    )
    assert actual == {
        line: [len(brute_force.split(line, separator)) >= n for n in counts]
        for line in lines
    }


def test_item_maps(spark):
    seeds = [
        "{\"rock\": 3, 'paper':02}",
        "{ }",
        '{ "a b" :  -2147483648 , "": +1 }',
        '{"{é𝐚}":2147483647}',
    ]
    texts = fuzz_strings(seeds, [*"{}\"':, \\\t\n-09x"]) + [
        "{" + ", ".join(['"a": 1'] * 50_000) + "}"
    ]

    def parse_entries(text):
        pairs = transform(
            item_maps.split_entries(text),
            lambda e: struct(item_maps.get_entry_name(e), item_maps.get_entry_count(e)),
        )
        return when(item_maps.is_item_map(text), pairs)

    assert apply_to_texts(spark, texts, parse_entries) == {
        text: brute_force.parse_item_map(text) for text in texts
    }


def test_product_lists(spark):
    seeds = [
        make_product_list(make_product()),
        make_product_list(make_product(), make_product("q") + ",Note=x"),
        "[{Size=M},{}]",
        "[{}]",
    ]
    fragments = [
        *"=,{} .-9",
        "==",
        ",,",
        "},{",
        ",Size=",
        ",Quantity=2147483648",
        ",Price=7",
    ]
    expected = {
        text: brute_force.product_list(text) for text in fuzz_strings(seeds, fragments)
    }
    lines_df = create_df(
        spark, [make_order_line(text, text) for text in expected], "order_feed"
    )

    reasons_df = items.validate_orders(lines_df, strict=True).select(
        "order_id", "reason"
    )
    assert dict(collect_rows(reasons_df)) == {
        text: reason for text, (reason, _) in expected.items()
    }
    assert {reason for reason, _ in expected.values()} == {
        None,
        "short_list",
        "bad_value",
        "missing_key",
        "bare_key",
    }
    items_df = items.order_items(items.validate_orders(lines_df)).drop("session_id")
    assert_rows_equal(
        items_df, [(text, *row) for text, (_, rows) in expected.items() for row in rows]
    )


FUZZED_JSON_LINES = fuzz_strings(
    [
        '{"a":"x","b":7,"a":"y\\"z"}',
        '{"a":null,"A":[1,{"a":2}],"c":{"d":1,"d":2}}',
        '{"b":"7","c":1.0,"d":true,"e":"","f":-2e3}',
        '{"seal":"1"}',
        '{"a":-10.50,"b":[0,1e2]}',
        '{"a":[1.0,{"b":2}]}',
        '{"a":"cut\x01,"b":true}',
        '{"a":"cut\\x}',
        "{}",
    ],
    [*"{}[]\",: 0'\\", "null", "NaN", "},{", "}]"],
)


def test_parse_string_fields_requires_a_single_valid_json_object(spark):
    actual = apply_to_texts(
        spark,
        FUZZED_JSON_LINES,
        lambda line: json_lines.parse_string_fields(line, ["a"]),
    )
    for line in FUZZED_JSON_LINES:
        parsed = brute_force.parse_json_object(line)
        assert (actual[line] is None) == (parsed is None), line
        if parsed is not None and isinstance(parsed.get("a"), str | None):
            assert actual[line]["a"] == parsed.get("a"), line
        elif parsed is not None:
            assert json.loads(actual[line]["a"]) == parsed["a"], line
            assert (
                isinstance(parsed["a"], dict | list) or actual[line]["a"] in line
            ), line


def test_infers_json_field_types(spark):
    type_names = {
        int: "long",
        float: "double",
        bool: "boolean",
        dict: "struct",
        list: "array",
        str: "string",
    }
    actual = apply_to_texts(spark, FUZZED_JSON_LINES, json_lines.field_kinds)
    for line in FUZZED_JSON_LINES:
        parsed = brute_force.parse_json_object(line) or {}
        expected = [
            (name, "empty" if value == "" else type_names.get(type(value)))
            for name, value in parsed.items()
        ]
        assert sorted(map(tuple, actual[line] or [])) == sorted(expected), line


def test_extracts_api_method_from_url(spark):
    expected = {
        "https://h.example/v1/list.v2.json?p=1": "list",
        "/go.do?next=/home": "go",
        "/ping?x=1": "ping",
        "health": "health",
        "/v1/?a": "",
        "/.hidden": "",
    }
    assert (
        apply_to_texts(
            spark, expected, lambda url: urls.strip_extension(urls.url_endpoint(url))
        )
        == expected
    )


def test_duplicate_query_parameters_keep_last_occurrence(spark):
    (actual,) = apply_to_texts(
        spark, ["/a?x=1&&y&x=2=3&=v&z=?&X=4&"], urls.query_parameters
    ).values()
    assert sorted(map(tuple, actual)) == [
        ("", "v"),
        ("X", "4"),
        ("x", "2"),
        ("y", ""),
        ("z", "?"),
    ]


def test_long_query_string_is_not_truncated(spark):
    url = "/a?" + "&".join(f"p{i % 50_000}={i}" for i in range(100_000))
    (actual,) = apply_to_texts(spark, [url], urls.query_parameters).values()
    assert dict(actual) == {f"p{i}": str(i + 50_000) for i in range(50_000)}


def test_parse_day_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2025-02-29",
        "2025-1-7",
        "2025/01/07",
        "2025-01-07 ",
        "2025-01-07\n",
        "0000-01-01",
        "",
    ]
    actual = apply_to_texts(spark, ["2024-02-29", *invalid], times.parse_day)
    assert actual == {"2024-02-29": dt.date(2024, 2, 29), **dict.fromkeys(invalid)}


def test_timestamps_use_utc_regardless_of_session_time_zone(spark):
    expected = {
        "2025-03-03T23:59:59.999999Z": dt.date(2025, 3, 3),
        "1969-12-31T23:59:59.999999Z": dt.date(1969, 12, 31),
        "2025-03-03T24:00:00.000000Z": None,
        "2025-03-03T23:59:60.000000Z": None,
        "2025-03-03T23:59:59.999Z": None,
    }
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert (
            apply_to_texts(
                spark,
                expected,
                lambda text: times.utc_day(times.parse_timestamp_micros(text)),
            )
            == expected
        )


def test_percent_divides_before_scaling_and_rounds_half_up(spark):
    ratios_df = create_df(
        spark, [(23, 160), (1, 800), (3, 2), (1, 0)], "part bigint, whole bigint"
    )
    assert_rows_equal(
        ratios_df.select(percent("part", "whole")),
        [(14.37,), (0.13,), (150.0,), (None,)],
    )


def generate_random_texts():
    rng = random.Random(3)
    alphabets = ["ab", "aab c", "x\n𝐚é."]
    texts = {
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 30)))
        for _ in range(600)
    }
    palindrome_half = "abc" * 20
    return [*texts, palindrome_half + palindrome_half[::-1], "xyxyyxyx", "abbcccb"]


@pytest.mark.parametrize("run_length", [1, 2, 3])
@pytest.mark.parametrize("name", ["remove_runs", "remove_runs_fully"])
def test_run_removal(spark, name, run_length):
    texts = generate_random_texts()
    actual = apply_to_texts(
        spark, [*texts, None], lambda text: getattr(characters, name)(text, run_length)
    )
    assert actual == {None: None} | {
        text: getattr(brute_force, name)(text, run_length) for text in texts
    }


def test_covering_span(spark):
    texts = generate_random_texts()
    actual = apply_to_texts(spark, [*texts, None], characters.covering_span)
    assert actual == {None: None} | {
        text: brute_force.compute_covering_span(text) for text in texts
    }
