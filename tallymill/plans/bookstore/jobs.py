"""Entry points for the bookstore jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.bookstore import audits, joins, repairs, sales
from tallymill.sources.tables import read_table, read_tables
from tallymill.sources.views import run_sql

CUSTOMERS = "book_customers"
PURCHASES = "book_purchases"
BOOKS = "books"
ADDRESSES = "book_addresses"
ALL_TABLES = (CUSTOMERS, PURCHASES, BOOKS, ADDRESSES)


def customer_purchases(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = joins.PURCHASE_COLUMNS
) -> DataFrame:
    """Join purchases to their customers.

    `columns` are SQL expressions over the `customer` and `purchase` aliases.
    """
    joined = joins.join_customers(*read_tables(spark, data_dir, PURCHASES, CUSTOMERS))
    return joined.selectExpr(*columns)


def customer_purchase_genres(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = joins.GENRE_COLUMNS
) -> DataFrame:
    """Return purchases with their customer, book genre and customer display name.

    `columns` are SQL expressions over the `customer`, `purchase` and `book` aliases.
    """
    customers, purchases, books = read_tables(
        spark, data_dir, CUSTOMERS, PURCHASES, BOOKS
    )
    return joins.join_books(
        joins.join_customers(purchases, customers), books
    ).selectExpr(*columns)


def customer_purchase_addresses(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = joins.ADDRESS_COLUMNS
) -> DataFrame:
    """Return one row per purchase and customer address, with the customer and book genre.

    `columns` are SQL expressions over the `customer`, `purchase`, `book` and `address` aliases.
    """
    tables = read_tables(spark, data_dir, *ALL_TABLES)
    return joins.join_all_dimensions(*tables).selectExpr(*columns)


def purchase_counts_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per customer, price, genre and address."""
    return joins.count_purchases_by_address(*read_tables(spark, data_dir, *ALL_TABLES))


def bookstore_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the purchases the four-table join drops (by reason), matches once or fans out."""
    return audits.classify_join_outcomes(*read_tables(spark, data_dir, *ALL_TABLES))


def address_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who share an address join key and would match each other's addresses."""
    return audits.find_key_collisions(
        *read_tables(spark, data_dir, CUSTOMERS, ADDRESSES)
    )


def address_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match address keys orphaned by outdated or misspelled names to the closest customer."""
    return repairs.fuzzy_match_orphan_keys(
        *read_tables(spark, data_dir, CUSTOMERS, ADDRESSES)
    )


def genre_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per genre and year, with its share of annual revenue and running total."""
    return sales.aggregate_revenue_by_genre_year(
        *read_tables(spark, data_dir, PURCHASES, BOOKS)
    )


def top_customers_per_shop_genre(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top `count` customers by total spend for each shop and genre."""
    return sales.get_top_spenders(
        *read_tables(spark, data_dir, CUSTOMERS, PURCHASES, BOOKS), count
    )


def sql_over_views(
    spark: SparkSession,
    data_dir: str,
    statement: str = sales.REVENUE_BY_CITY_AND_GENDER_SQL,
    tables: Sequence[str] = (CUSTOMERS, PURCHASES),
    create_only: bool = False,
) -> DataFrame:
    """Run a SQL statement over `tables`. The default returns revenue per city and gender.

    The tables are registered as temporary views. With `create_only`, the job fails if a view with
    the same name already exists.
    """
    views = {name: read_table(spark, data_dir, name) for name in tables}
    return run_sql(spark, statement, views, replace=not create_only)
