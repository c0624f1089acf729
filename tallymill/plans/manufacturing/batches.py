"""Batch-level stock balances and recall lists derived from production and sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tallymill.functions.measures import sum_or_zero
from tallymill.operators.joins import skew_join
from tallymill.operators.summaries import union_by_name
from tallymill.plans.manufacturing import ledger
from tallymill.plans.manufacturing.lines import production_lines, sale_lines
from tallymill.sources.folders import materialize


def compute_stock_balance(logs: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute the remaining stock for each batch and item that was produced or sold.

    A negative balance means the item was oversold.
    """
    produced, discarded, sold = map(
        sum_or_zero, ("produced_count", "discarded_count", "quantity")
    )
    return (
        union_by_name(production_lines(logs), sale_lines(invoices))
        .filter(col("batch_id").isNotNull())
        .groupBy(*ledger.BATCH_ITEM_KEYS)
        .agg(
            produced.alias("produced"),
            discarded.alias("discarded"),
            sold.alias("sold"),
            (produced - discarded - sold).alias("balance"),
            (count("produced_count") > 0).alias("logged"),
        )
    )


def build_recall_list(
    logs: DataFrame, invoices: DataFrame, complaints: DataFrame, max_defect_rate: float
) -> DataFrame:
    """List customers who bought a batch item whose defect rate exceeds `max_defect_rate`."""
    complaint_quantities = ledger.sum_complaint_quantity_by_batch(
        ledger.match_sales_to_complaints(invoices, complaints)
    )
    produced = col("produced")
    defects = col("defects")
    recalled_batch_items = materialize(
        union_by_name(production_lines(logs), complaint_quantities)
        .groupBy(*ledger.BATCH_ITEM_KEYS)
        .agg(
            F.sum("produced_count").alias("produced"),
            (F.sum("discarded_count") + sum_or_zero("complaints_count")).alias(
                "defects"
            ),
        )
        .filter((produced > 0) & (defects > max_defect_rate * produced))
        .select(
            *ledger.BATCH_ITEM_KEYS, try_divide(defects, produced).alias("defect_share")
        )
    )
    affected_invoices = skew_join(
        invoices,
        recalled_batch_items.select("batch_id").distinct(),
        ["batch_id"],
        "left_semi",
    )
    sales = sale_lines(affected_invoices).filter(col("customer_id").isNotNull())
    return (
        skew_join(sales, recalled_batch_items, ledger.BATCH_ITEM_KEYS)
        .groupBy(*ledger.BATCH_ITEM_KEYS, "customer_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.max("defect_share").alias("defect_share"),
        )
    )
