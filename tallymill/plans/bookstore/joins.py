"""Joins between purchases and the customer, book and address dimensions.

The tables are aliased as `customer`, `purchase`, `book` and `address` so that callers can select
output columns with SQL expressions. Customers and books are unique by key and neither side is
aggregated, so Spark automatically broadcasts small tables and splits skewed customer partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, lit

from tallymill.operators.joins import skew_join

CITY_SUFFIX = " Mumbai"

PURCHASE_COLUMNS = ("customer.cust_id", "purchase.customer_id", "purchase.price")
GENRE_COLUMNS = (
    *PURCHASE_COLUMNS,
    "book.genre",
    "if(customer.cust_id = 'C1', 'Featured Customer', customer.cust_id) AS customer_name",
)
ADDRESS_COLUMNS = (
    *GENRE_COLUMNS,
    f"address.address || '{CITY_SUFFIX}' AS full_address",
)


def build_address_key() -> Column:
    """Build the address join key by concatenating customer ID and name with no separator."""
    return concat("cust_id", "cust_name")


def _build_customer_join_condition() -> Column:
    return col("purchase.customer_id") == col("customer.cust_id")


def join_customers(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join purchases to customers on customer ID."""
    return purchases.alias("purchase").join(
        customers.alias("customer"), _build_customer_join_condition()
    )


def join_books(purchases: DataFrame, books: DataFrame, how: str = "inner") -> DataFrame:
    """Join purchases to books on ISBN, dropping unmatched purchases by default."""
    return purchases.join(
        books.alias("book"), col("book_isbn") == col("book.isbn"), how
    )


def join_all_dimensions(
    customers: DataFrame, purchases: DataFrame, books: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Join purchases to customers, books and addresses, giving one row per purchase and address.

    Customers are joined to addresses first to avoid a shuffle of the much larger purchases table.
    """
    customer_addresses = customers.alias("customer").join(
        addresses.alias("address"), build_address_key() == col("address.customer_key")
    )
    return join_books(purchases.alias("purchase"), books).join(
        customer_addresses, _build_customer_join_condition()
    )


def count_purchases_by_address(
    customers: DataFrame, purchases: DataFrame, books: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Count the rows of the four-table join per customer, price, genre and address.

    Purchases and addresses are pre-aggregated and their counts multiplied to avoid join fan-out.
    """
    purchase_counts = (
        join_books(purchases, books).groupBy("customer_id", "price", "genre").count()
    )
    address_counts = addresses.groupBy("customer_key", "address").agg(
        count("*").alias("copies")
    )
    customer_keys = customers.select(
        col("cust_id").alias("customer_id"), build_address_key().alias("customer_key")
    )
    return skew_join(
        purchase_counts,
        skew_join(address_counts, customer_keys, ["customer_key"]),
        ["customer_id"],
    ).select(
        "customer_id",
        "price",
        "genre",
        concat("address", lit(CITY_SUFFIX)).alias("full_address"),
        (col("count") * col("copies")).alias("purchases"),
    )
