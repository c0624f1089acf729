"""Production unit analytics: corrected rates, rankings, costs, connected units and reach."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    try_divide,
    zeroifnull,
)

from tallymill.functions.measures import (
    estimate_distinct_count,
    build_hll_sketch,
    sum_or_zero,
)
from tallymill.operators.graphs import connected_components
from tallymill.operators.joins import skew_join
from tallymill.operators.ranking import get_top_n_per_group
from tallymill.plans.manufacturing import ledger, reports
from tallymill.plans.manufacturing.lines import production_lines, sale_lines
from tallymill.sources.folders import materialize

UNIT_KEY = "production_unit_id"


def compute_corrected_defect_rates(
    logs: DataFrame, invoices: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Compute defect rates per production unit and item, correcting the biases in report 1.

    Discards are matched by name, each sale line counts once regardless of duplicate complaints,
    and the complaint quantity of a shared batch is split evenly across its units.
    """
    totals_df = materialize(
        production_lines(logs)
        .groupBy(*ledger.UNIT_BATCH_ITEM_KEYS)
        .agg(
            F.sum("produced_count").alias("produced"),
            F.sum("discarded_by_name").alias("discarded"),
        )
    )
    batch_complaints_df = (
        ledger.match_sales_to_complaints(invoices, complaints)
        .groupBy(*ledger.BATCH_ITEM_KEYS)
        .agg(F.sum("quantity").alias("pieces"))
    )
    unit_counts_df = totals_df.groupBy(*ledger.BATCH_ITEM_KEYS).agg(
        count("*").alias("units")
    )
    allocation_df = batch_complaints_df.join(
        unit_counts_df, list(ledger.BATCH_ITEM_KEYS)
    )
    total_defects = col("discarded") + col("complained")
    return (
        skew_join(totals_df, allocation_df, ledger.BATCH_ITEM_KEYS, "left")
        .groupBy(*ledger.UNIT_ITEM_KEYS)
        .agg(
            F.sum("produced").alias("produced"),
            F.sum("discarded").alias("discarded"),
            sum_or_zero(col("pieces") / col("units")).alias("complained"),
        )
        .withColumn("defect_percent", try_divide(total_defects, "produced") * 100)
    )


def rank_units_by_defect_rate(ledger_df: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` units by defect rate for each item, with each unit's QA detection rate."""
    valid_df = materialize(ledger_df.dropna(subset=[UNIT_KEY]))
    rates_df = valid_df.select(
        *ledger.UNIT_ITEM_KEYS, reports.defect_percent()
    ).dropna()
    ranked_df = get_top_n_per_group(
        rates_df, ["item"], [desc("defect_percent"), UNIT_KEY], top_n
    )
    return ranked_df.join(
        reports.compute_qa_detection_rates(valid_df), UNIT_KEY
    ).select(
        "item", "position", UNIT_KEY, "defect_percent", "percent_detected_defects_by_qa"
    )


def compute_defect_costs(ledger_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Sum defect costs per unit using `prices_df` (`item`, `cents`), excluding unpriced items."""
    return (
        ledger_df.join(prices_df, "item")
        .groupBy(UNIT_KEY)
        .agg(
            F.sum(col("discarded_by_qa") * col("cents")).alias("discard_cents"),
            F.sum(col("complaints_by_cust") * col("cents")).alias("complaint_cents"),
        )
    )


def find_connected_units(logs: DataFrame) -> DataFrame:
    """Find connected components of units that share batches, labeled by their minimum unit ID.

    Each unit gets an edge to its batch's minimum unit ID rather than to every other unit, so the
    edge count is bounded by the log row count even if a third of all units share one batch.
    """
    unit_batches_df = logs.select(UNIT_KEY, "batch_id").dropna(subset=[UNIT_KEY])
    shared_batches_df = (
        unit_batches_df.groupBy("batch_id")
        .agg(F.min(UNIT_KEY).alias("target"), F.max(UNIT_KEY).alias("largest"))
        .filter(col("target") != col("largest"))
    )
    edges_df = skew_join(unit_batches_df, shared_batches_df, ["batch_id"]).select(
        col(UNIT_KEY).alias("source"), "target"
    )
    components_df = connected_components(edges_df).toDF(UNIT_KEY, "group_id")
    non_root_counts_df = components_df.groupBy("group_id").agg(
        count("*").alias("followers")
    )
    unit_groups_df = (
        unit_batches_df.select(UNIT_KEY)
        .distinct()
        .join(components_df, UNIT_KEY, "left")
        .withColumn("group_id", coalesce("group_id", UNIT_KEY))
    )
    return skew_join(unit_groups_df, non_root_counts_df, ["group_id"], "left").select(
        UNIT_KEY, "group_id", (1 + zeroifnull("followers")).alias("group_size")
    )


def estimate_customer_reach(logs: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the batch count and approximate distinct customer count per production unit.

    Customers are aggregated into HLL sketches per batch and item before the join, so the cost of a
    batch scales with the sum of its units and customers rather than their product.
    """
    production_keys_df = (
        production_lines(logs)
        .dropna(subset=[UNIT_KEY])
        .select(*ledger.UNIT_BATCH_ITEM_KEYS)
        .distinct()
    )
    customer_sketches_df = (
        sale_lines(invoices)
        .dropna(subset=["customer_id", "batch_id"])
        .groupBy(*ledger.BATCH_ITEM_KEYS)
        .agg(build_hll_sketch("customer_id").alias("sketch"))
    )
    return (
        skew_join(
            production_keys_df, customer_sketches_df, ledger.BATCH_ITEM_KEYS, "left"
        )
        .groupBy(UNIT_KEY)
        .agg(
            count_distinct("batch_id").alias("batches"),
            estimate_distinct_count("sketch").alias("customers"),
        )
    )
