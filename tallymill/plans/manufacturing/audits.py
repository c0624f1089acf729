"""Checks that reconcile the quality reports with their inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    get,
    lit,
    when,
    zeroifnull,
)

from tallymill.functions import item_maps
from tallymill.operators.joins import skew_join
from tallymill.operators.rows import add_columns_with_pushdown_barrier
from tallymill.operators.summaries import count_table_rows, union_by_name
from tallymill.plans.manufacturing import ledger, lines
from tallymill.sources.folders import materialize
from tallymill.sources.output import get_rejected_rows

# Indexed by the number of stages a complaint passes when being matched to a production unit.
_UNMATCHED_REASONS_BY_STAGE = (
    "unknown_invoice",
    "malformed_invoice",
    "item_not_on_invoice",
    "unknown_batch",
)


def compute_stage_counts(
    logs: DataFrame,
    invoices: DataFrame,
    complaints: DataFrame,
    discard_order: Sequence[str] = lines.DISCARD_ORDER,
) -> DataFrame:
    """Return a single row with the row and distinct key counts at each report stage.

    Null counts as a key value. Report 1 has one row per unit and item, and report 3 has one per
    unit, regardless of the complaints attributed to them.
    """
    production_lines = lines.production_lines(logs, discard_order)
    production_keys = materialize(
        production_lines.select(*ledger.UNIT_BATCH_ITEM_KEYS).distinct()
    )
    counts = count_table_rows(
        complaint_rows=complaints,
        units=production_keys.select("production_unit_id").distinct(),
        unit_items=production_keys.select(*ledger.UNIT_ITEM_KEYS).distinct(),
        unit_batch_items=production_keys,
        complained_batch_items=ledger.sum_complaint_quantity_by_batch(
            ledger.match_sales_to_complaints(invoices, complaints)
        ),
    )
    return counts.withColumns(
        {"report1_rows": col("unit_items"), "report3_rows": col("units")}
    )


def find_rejected_inputs(logs: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return invoice and log rows that fail validation, with the reason and invalid raw text."""
    invalid_item_map = when(
        col("reason") == "bad_produced", col("items_produced")
    ).otherwise(col("items_discarded"))
    return union_by_name(
        get_rejected_rows(lines.validate_input("invoices", invoices)).withColumns(
            {"source": lit("invoices"), "raw_text": col("items_summary")}
        ),
        get_rejected_rows(lines.validate_input("production_logs", logs)).withColumns(
            {"source": lit("production_logs"), "raw_text": invalid_item_map}
        ),
    ).select(
        "source", "invoice_id", "production_unit_id", "batch_id", "reason", "raw_text"
    )


def unmatched_complaints(
    logs: DataFrame, invoices: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Return complaints that match no production unit, with the `reason` and row count."""
    complaint_counts = complaints.groupBy(
        "invoice_id", col("defective_item").alias("item")
    ).agg(count("*").alias("complaint_rows"))
    invoice_lines = materialize(_get_referenced_invoice_lines(invoices, complaints))
    logged_batch_items = lines.production_lines(logs).select(
        *ledger.BATCH_ITEM_KEYS, lit(1).alias("logged")
    )
    invoice_stages = invoice_lines.groupBy("invoice_id").agg(
        (1 + F.max("well_formed").cast("int")).alias("invoice_steps")
    )
    line_stages = (
        skew_join(
            invoice_lines, logged_batch_items.distinct(), ledger.BATCH_ITEM_KEYS, "left"
        )
        .groupBy(*ledger.INVOICE_ITEM_KEYS)
        .agg((1 + zeroifnull(F.max("logged"))).alias("line_steps"))
    )
    complaint_stages = skew_join(
        complaint_counts, invoice_stages, ["invoice_id"], "left"
    )
    complaint_stages = skew_join(
        complaint_stages, line_stages, ledger.INVOICE_ITEM_KEYS, "left"
    )
    stages_passed = zeroifnull("invoice_steps") + zeroifnull("line_steps")
    stage_failure_reason = get(lit(list(_UNMATCHED_REASONS_BY_STAGE)), stages_passed)
    has_missing_field = col("invoice_id").isNull() | col("item").isNull()
    reason = when(has_missing_field, "missing_field").otherwise(stage_failure_reason)
    return complaint_stages.select(
        "invoice_id",
        col("item").alias("defective_item"),
        reason.alias("reason"),
        "complaint_rows",
    ).dropna(subset=["reason"])


def _get_referenced_invoice_lines(
    invoices: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Explode the invoices referenced by complaints into one row per item.

    An invoice with an empty or malformed summary yields one row with a null item.
    """
    summary = col("items_summary")
    referenced_invoices = ledger.filter_invoices_with_complaints(invoices, complaints)
    entry = explode_outer(when(col("well_formed"), item_maps.split_entries(summary)))
    return (
        add_columns_with_pushdown_barrier(
            referenced_invoices, well_formed=item_maps.is_item_map(summary)
        )
        .withColumn("entry", entry)
        .select(
            "invoice_id",
            "well_formed",
            "batch_id",
            item_maps.get_entry_name(col("entry")).alias("item"),
        )
    )


def find_discard_order_conflicts(logs: DataFrame) -> DataFrame:
    """Find units and items whose discard counts differ when looked up by position and by name."""
    by_position = col("discarded_count")
    by_name = col("discarded_by_name")
    return (
        lines.production_lines(logs)
        .groupBy(*ledger.UNIT_ITEM_KEYS)
        .agg(
            count_if(by_position != by_name).alias("differing_lines"),
            F.sum(by_position).alias("by_position"),
            F.sum(by_name).alias("by_name"),
        )
        .filter(col("differing_lines") > 0)
    )
