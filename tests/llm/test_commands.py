"""Test the command-line interface for the corpus jobs."""

import runpy
import sys

import pytest

from tests.llm.corpus import write_corpus_dir
from tests.support import assert_rows_equal


def test_cli_passes_options_to_job(spark, tmp_path, monkeypatch):
    data_dir = write_corpus_dir(
        spark, tmp_path, embeddings=[(n, [float(n)]) for n in range(1, 5)]
    )
    options = ["--query-every", "2", "--count", "1", "--save", f"{tmp_path}/result"]
    monkeypatch.setattr(sys, "argv", ["llm", "nearest_neighbours", data_dir, *options])
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("tallymill.llm", run_name="__main__")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result"), [(2, 1, 4, 8.0), (4, 1, 3, 12.0)]
    )
