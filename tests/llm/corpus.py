"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.llm.tables import CORPUS_SCHEMAS
from tests.support import assert_rows_equal, create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row version words place hash line path size count position rule start sketch content "
    "tile block removed ids pool digest first host layout shared score dimensions code window"
).split()


def generate_words(
    count: int, seed: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words, so that texts with different seeds share no passages."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def text(count: int, seed: int, alphabet: str = string.ascii_lowercase) -> str:
    """Generate a single line of random words."""
    return " ".join(generate_words(count, seed, alphabet))


def split_words(content: str | None) -> list[str]:
    """Split text into ASCII-lowercased words (reference tokenizer)."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), content or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that expose name collisions and quoting bugs, then repartition."""
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "a.b"]}
    ).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra conflicting columns."""
    return add_conflicting_columns(create_df(spark, rows, "doc_id bigint, text string"))


def write_corpus_dir(spark: SparkSession, data_dir: Path, **tables: Iterable) -> str:
    """Write the tables as Parquet and return the directory. Short rows are padded with nulls."""
    for name, rows in tables.items():
        num_columns = CORPUS_SCHEMAS[name].count(",") + 1
        padded = [(*row, *[None] * (num_columns - len(row))) for row in rows]
        create_df(spark, padded, CORPUS_SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def assert_matches_corpus_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match DuckDB's output for `sql` on the corpus tables."""
    connection = duckdb.connect()
    for name in CORPUS_SCHEMAS:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    expected = connection.execute(sql)
    assert result.columns == [column[0] for column in expected.description]
    assert_rows_equal(result, expected.fetchall())


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to a Python worker."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().sparkPlan().toString()
        )
    )
