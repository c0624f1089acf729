"""Defect ledger: join complaints to batches via invoices and attribute them to production units.

A complaint marks the full quantity of each sale line with the same invoice and item as defective.
Duplicate complaints each count. The full total is attributed to every unit that logged the batch
and item. Join inputs are pre-aggregated, so duplicates increase the totals without row fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallymill.functions.measures import sum_or_zero
from tallymill.operators.joins import skew_join
from tallymill.operators.rows import repeat_rows
from tallymill.plans.manufacturing.lines import (
    DISCARD_ORDER,
    production_lines,
    sale_lines,
)

INVOICE_ITEM_KEYS = ("invoice_id", "item")
BATCH_ITEM_KEYS = ("batch_id", "item")
UNIT_ITEM_KEYS = ("production_unit_id", "item")
UNIT_BATCH_ITEM_KEYS = ("production_unit_id", "batch_id", "item")

MATCHES_SCHEMA = (
    "invoice_id bigint, item string, customer_id string, batch_id string, quantity int"
)
BATCH_TOTALS_SCHEMA = (
    "production_unit_id string, batch_id string, item string, "
    "produced_counts bigint, discarded_counts bigint"
)
LEDGER_SCHEMA = (
    "production_unit_id string, item string, produced_total bigint, discarded_by_qa bigint, "
    "complaints_by_cust bigint, discarded_total bigint"
)
# Maps each batch-level count column to the alias of its sum in the ledger.
_LEDGER_SUM_ALIASES = {
    "produced_counts": "produced_total",
    "discarded_counts": "discarded_by_qa",
    "complaints_count": "complaints_by_cust",
}


def count_complaints(complaints: DataFrame) -> DataFrame:
    """Count complaints per invoice and item as `complaint_rows`, dropping null join keys."""
    valid_df = complaints.select(
        "invoice_id", col("defective_item").alias("item")
    ).dropna()
    return valid_df.groupBy(*INVOICE_ITEM_KEYS).agg(count("*").alias("complaint_rows"))


def filter_invoices_with_complaints(
    invoices: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Return the invoices referenced by at least one complaint."""
    invoice_ids_df = complaints.select("invoice_id").distinct()
    return skew_join(invoices, invoice_ids_df, ["invoice_id"], "left_semi")


def match_sales_to_complaints(invoices: DataFrame, complaints: DataFrame) -> DataFrame:
    """Return the sale lines that match a complaint, each with its `complaint_rows` count.

    Few invoices have complaints, so invoices are filtered before they are exploded.
    """
    sales_df = sale_lines(filter_invoices_with_complaints(invoices, complaints))
    return skew_join(sales_df, count_complaints(complaints), INVOICE_ITEM_KEYS)


def explode_by_complaint(matched_sales_df: DataFrame) -> DataFrame:
    """Repeat each sale line from `match_sales_to_complaints` once per matching complaint."""
    exploded_df = repeat_rows(matched_sales_df, "complaint_rows")
    return exploded_df.select(*INVOICE_ITEM_KEYS, "customer_id", "batch_id", "quantity")


def sum_complaint_quantity_by_batch(matched_sales_df: DataFrame) -> DataFrame:
    """Sum complaint quantity per batch and item, including null batch IDs.

    Expects the output of `match_sales_to_complaints`.
    """
    complaint_quantity = F.sum(col("quantity") * col("complaint_rows"))
    return matched_sales_df.groupBy(*BATCH_ITEM_KEYS).agg(
        complaint_quantity.alias("complaints_count")
    )


def aggregate_batch_totals(production_df: DataFrame) -> DataFrame:
    """Sum produced and discarded quantities from `production_lines` per unit, batch and item."""
    return production_df.groupBy(*UNIT_BATCH_ITEM_KEYS).agg(
        F.sum("produced_count").alias("produced_counts"),
        F.sum("discarded_count").alias("discarded_counts"),
    )


def join_batch_complaints(
    totals_df: DataFrame, batch_complaints_df: DataFrame
) -> DataFrame:
    """Left join batch totals to complaint quantities, leaving null where a batch has none."""
    return skew_join(totals_df, batch_complaints_df, BATCH_ITEM_KEYS, "left").select(
        *totals_df.columns, "complaints_count"
    )


def batch_quality(
    logs: DataFrame,
    invoices: DataFrame,
    complaints: DataFrame,
    discard_order: Sequence[str] = DISCARD_ORDER,
) -> DataFrame:
    """Sum raw inputs into produced, discarded and complaint quantities per unit, batch and item."""
    batch_complaints_df = sum_complaint_quantity_by_batch(
        match_sales_to_complaints(invoices, complaints)
    )
    return join_batch_complaints(
        aggregate_batch_totals(production_lines(logs, discard_order)),
        batch_complaints_df,
    )


def build_unit_ledger(batch_quality_df: DataFrame) -> DataFrame:
    """Sum batch counts per unit and item. Null units form a group; missing counts default to 0."""
    aggregations = (
        sum_or_zero(column if column in batch_quality_df.columns else lit(0)).alias(
            alias
        )
        for column, alias in _LEDGER_SUM_ALIASES.items()
    )
    total_defects = col("discarded_by_qa") + col("complaints_by_cust")
    return (
        batch_quality_df.groupBy(*UNIT_ITEM_KEYS)
        .agg(*aggregations)
        .withColumn("discarded_total", total_defects)
    )


def defect_ledger(
    logs: DataFrame,
    invoices: DataFrame,
    complaints: DataFrame,
    discard_order: Sequence[str] = DISCARD_ORDER,
) -> DataFrame:
    """Sum raw inputs into produced, discarded and complaint quantities per unit and item."""
    return build_unit_ledger(batch_quality(logs, invoices, complaints, discard_order))
