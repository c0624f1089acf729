"""The input tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "line string"

SCHEMAS = {
    "production_logs": (
        "production_unit_id string, batch_id string, items_produced string, items_discarded string"
    ),
    "invoices": "invoice_id bigint, customer_id string, items_summary string, batch_id string",
    "complaints": "invoice_id bigint, defective_item string",
    "access_log": LINES_SCHEMA,
    "order_feed": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "people_lines": LINES_SCHEMA,
    "site_visits": "user_id bigint, visited_on string, time_spent int",
    "books": "isbn string, genre string",
    "book_customers": "cust_id string, cust_name string, age int, city string, gender string",
    "book_addresses": "customer_key string, address string",
    "book_purchases": (
        "purchase_year int, customer_id string, book_isbn string, shop string, price int"
    ),
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the Parquet file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
