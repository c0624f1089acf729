"""API usage metrics: traffic share and query parameter usage per method."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, inline, when

from tallymill.functions.fields import get_field
from tallymill.functions.measures import percent
from tallymill.functions.urls import (
    has_query,
    query_parameters,
    strip_extension,
    url_endpoint,
)
from tallymill.operators.joins import add_group_aggregates
from tallymill.plans.weblog.entries import SEPARATOR, URL_FIELD, has_url


def extract_api_endpoint(url: Column) -> Column:
    """Return the endpoint of an API call (a URL with a query string), or null for other URLs."""
    return when(has_query(url), url_endpoint(url)).alias("endpoint")


def count_by_endpoint(lines: DataFrame, url_field: int = URL_FIELD) -> DataFrame:
    """Count lines per API `endpoint` in batch or streaming input, without validating timestamps.

    Non-API URLs are counted under a null endpoint, so the same pass also yields the total.
    """
    url = get_field(col("line"), SEPARATOR, url_field)
    return lines.filter(has_url(url_field)).groupBy(extract_api_endpoint(url)).count()


def add_method_and_percentage(
    counts: DataFrame, count_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add each endpoint's `method` and its `percentage` of the total count within the `per` group."""
    new_columns = {
        "method": strip_extension(col("endpoint")),
        "percentage": percent(count_col, "total"),
    }
    return (
        add_group_aggregates(counts, per, total=F.sum(count_col))
        .withColumns(new_columns)
        .drop("total")
    )


def endpoint_shares(counts: DataFrame) -> DataFrame:
    """Compute each endpoint's percentage of all lines from materialized `count_by_endpoint` output.

    `a.json` and `a.xml` remain separate rows, both with the method `a`.
    """
    shares = add_method_and_percentage(counts, "count").filter(
        col("endpoint").isNotNull()
    )
    return shares.select("endpoint", "method", "count", "percentage")


def aggregate_parameter_usage(requests: DataFrame) -> DataFrame:
    """Count requests and distinct values per method and query parameter."""
    return (
        requests.filter(has_query(col("url")))
        .select("method", inline(query_parameters(col("url"))))
        .groupBy("method", col("key").alias("parameter"))
        .agg(
            count("*").alias("requests"),
            count_distinct("value").alias("distinct_values"),
        )
    )
