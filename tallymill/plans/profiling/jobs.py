"""Entry points for the profiling jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.operators.summaries import get_partition_sizes, union_by_name
from tallymill.plans.audience.people import person_fault
from tallymill.plans.profiling import inputs
from tallymill.plans.ratings.lines import rating_fault
from tallymill.plans.weblog.entries import request_fault
from tallymill.sources.tables import read_table

# The main join and grouping keys used by the jobs.
JOIN_KEYS = (
    "invoices.customer_id",
    "invoices.batch_id",
    "complaints.invoice_id",
    "book_purchases.customer_id",
    "book_purchases.book_isbn",
    "site_visits.user_id",
)


def line_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, short, invalid and duplicate lines in the three delimited text inputs."""
    validators = {
        "access_log": request_fault,
        "rating_lines": rating_fault,
        "people_lines": person_fault,
    }
    audits = []
    for table_name, validator in validators.items():
        quality_metrics = inputs.profile_line_quality(
            read_table(spark, data_dir, table_name), validator()
        )
        audits.append(quality_metrics.select(lit(table_name).alias("source"), "*"))
    return union_by_name(*audits)


def join_key_skew(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = JOIN_KEYS, count: int = 10
) -> DataFrame:
    """Find the hot keys in each `table.column`, which cause skew regardless of file layout."""
    tables = {key: read_table(spark, data_dir, key.partition(".")[0]) for key in keys}
    return inputs.profile_key_skew(tables, count)


def partition_profile(
    spark: SparkSession, data_dir: str, table: str = "book_customers"
) -> DataFrame:
    """Count the rows in each partition of a table as Spark loads it, to detect partition skew."""
    return get_partition_sizes(read_table(spark, data_dir, table))
