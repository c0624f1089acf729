"""Complaint rates by customer and customer group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallymill.operators.joins import add_group_aggregates
from tallymill.operators.summaries import union_by_name
from tallymill.plans.manufacturing.ledger import match_sales_to_complaints
from tallymill.plans.manufacturing.lines import sale_lines
from tallymill.plans.manufacturing.reports import customer_group
from tallymill.sources.folders import materialize


def compute_complaint_rates(invoices: DataFrame, complaints: DataFrame) -> DataFrame:
    """Compute the fraction of sale lines with a complaint for each customer and their group."""
    # Union all sale lines with those that have complaints so that one aggregation counts both.
    customer_rates = materialize(
        union_by_name(
            sale_lines(invoices), match_sales_to_complaints(invoices, complaints)
        )
        .filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            customer_group(),
            count_if(col("complaint_rows").isNull()).alias("sale_line_count"),
            count("complaint_rows").alias("complained_lines"),
        )
        .withColumn("complaint_rate", col("complained_lines") / col("sale_line_count"))
    )
    group_rate = F.sum("complained_lines") / F.sum("sale_line_count")
    return add_group_aggregates(
        customer_rates, ["customer_group"], group_rate=group_rate
    )
