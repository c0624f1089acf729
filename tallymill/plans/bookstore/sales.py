"""Bookstore revenue by genre, year, shop and customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_divide

from tallymill.functions.measures import sum_or_zero
from tallymill.operators.ranking import get_top_n_per_group
from tallymill.plans.bookstore.joins import join_books, join_customers

# Pre-aggregate purchases to one row per customer so that hot keys do not skew the join.
REVENUE_BY_CITY_AND_GENDER_SQL = """
SELECT city, gender, sum(purchases) AS purchases, count(*) AS buyers, sum(revenue) AS revenue
FROM (
    SELECT customer_id, count(*) AS purchases, sum(price) AS revenue
    FROM book_purchases
    GROUP BY customer_id
)
JOIN book_customers ON cust_id = customer_id
GROUP BY city, gender
"""


def aggregate_revenue_by_genre_year(
    purchases: DataFrame, books: DataFrame
) -> DataFrame:
    """Sum revenue per genre and year, with its annual share and the genre's running total.

    The window functions run after aggregation, over one row per genre and year.
    """
    totals = (
        join_books(purchases.filter(col("purchase_year").isNotNull()), books)
        .groupBy("genre", "purchase_year")
        .agg(count("*").alias("purchases"), sum_or_zero("price").alias("revenue"))
    )
    annual_revenue = F.sum("revenue").over(Window.partitionBy("purchase_year"))
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("genre").orderBy("purchase_year")
    )
    return totals.withColumns(
        {
            "year_share": try_divide("revenue", annual_revenue),
            "cumulative_revenue": cumulative_revenue,
        }
    )


def get_top_spenders(
    customers: DataFrame, purchases: DataFrame, books: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` customers by total spend for each shop and genre."""
    customer_spend = (
        join_books(purchases.filter(col("price").isNotNull()), books)
        .groupBy("shop", "genre", "customer_id")
        .agg(F.sum("price").alias("spent"))
    )
    top_spenders = get_top_n_per_group(
        join_customers(customer_spend, customers),
        ["shop", "genre"],
        [desc("spent"), "cust_id"],
        top_n,
    )
    return top_spenders.select(
        "shop", "genre", "position", "cust_id", "cust_name", "city", "spent"
    )
