"""Tests for repairing unmatched address keys against a brute-force search of all customers."""

import random
import re
from collections import Counter

from tallymill.plans.bookstore.jobs import address_key_repair
from tests.brute_force import edit_distance
from tests.support import assert_rows_equal, connect_duckdb, write_tables


def folded(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def compute_expected_links(data_dir):
    customers = (
        connect_duckdb(data_dir)
        .execute("SELECT cust_id, cust_name FROM book_customers")
        .fetchall()
    )
    key_counts = Counter(
        key
        for (key,) in connect_duckdb(data_dir)
        .execute("SELECT #1 FROM book_addresses")
        .fetchall()
    )
    for key in (
        set(key_counts)
        - {None}
        - {cust_id + name for cust_id, name in customers if name is not None}
    ):
        distances = {
            cust_id: edit_distance(folded(key)[len(cust_id) :], folded(name))
            for cust_id, name in customers
            if folded(key).startswith(folded(cust_id))
        }
        min_distance = min(distances.values(), default=None)
        nearest_ids = [
            cust_id
            for cust_id, distance in distances.items()
            if distance == min_distance
        ]
        yield key, key_counts[key], max(nearest_ids, default=None), min_distance, len(
            nearest_ids
        ) > 1


def test_key_repair_matches_brute_force(spark, data_dir):
    assert_rows_equal(
        address_key_repair(spark, data_dir), list(compute_expected_links(data_dir))
    )


def test_handles_overlapping_id_prefixes_and_non_ascii_names(spark, tmp_path):
    rng = random.Random(0)

    def generate_name():
        return "".join(rng.choices("1aAéÉ𝐚𝐛 ", k=rng.randint(0, 5)))

    customers = [
        (f"C{n}", generate_name() or None, None, None, None) for n in range(120)
    ]
    addresses = [
        (f"{rng.choice('CcX')}{rng.randrange(130)}{generate_name()}", None)
        for _ in range(500)
    ]
    data_dir = write_tables(
        tmp_path, book_customers=customers, book_addresses=addresses
    )
    assert_rows_equal(
        address_key_repair(spark, data_dir), list(compute_expected_links(data_dir))
    )
