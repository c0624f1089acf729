"""Reconcile the three inputs with the reported, dropped and attributed totals per item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.functions.measures import sum_or_zero
from tallymill.operators.summaries import union_by_name
from tallymill.plans.manufacturing import ledger, lines, reports
from tallymill.sources.actions import run_concurrently
from tallymill.sources.folders import materialize

MEASURES = (
    "produced",
    "discards_logged",
    "discards_reported",
    "sold",
    "sold_reported",
    "matches",
    "matches_reported",
    "complained",
    "complained_lost",
    "charged",
)


def reconcile(
    logs: DataFrame,
    invoices: DataFrame,
    complaints: DataFrame,
    options: reports.ReportOptions,
) -> DataFrame:
    """Compute `MEASURES` for every item in a valid row, reusing the report transformations.

    `discards_logged` matches discards by name and `discards_reported` by position.
    `complained_lost` is the complaint quantity not attributed to any production unit, while
    `charged` counts a batch's complaint quantity once per unit that logged the batch.
    """
    totals_df, matched_sales_df, purchases_df = run_concurrently(
        logs.sparkSession,
        lambda: materialize(
            ledger.aggregate_batch_totals(
                lines.production_lines(logs, options.discard_order)
            )
        ),
        lambda: materialize(
            ledger.match_sales_to_complaints(invoices, complaints).drop("invoice_id")
        ),
        lambda: materialize(reports.sum_purchases_by_group(invoices)),
    )
    batch_complaints_df = ledger.sum_complaint_quantity_by_batch(matched_sales_df)
    item = col("item")
    batch_keys_df = totals_df.select(*ledger.BATCH_ITEM_KEYS).distinct()
    reported_df = purchases_df.join(
        reports.count_complaints_by_group(matched_sales_df),
        "customer_group",
        "left_semi",
    )
    eligible_groups_df = (
        reported_df.filter(item == options.count_from_item)
        if options.count_from_item
        else reported_df
    )
    match_counts_df = matched_sales_df.groupBy(reports.customer_group(), "item").agg(
        F.sum("complaint_rows").alias("count")
    )

    def select_measures(df: DataFrame, **columns: str) -> DataFrame:
        return df.select(
            "item", *(col(column).alias(name) for name, column in columns.items())
        )

    measures_df = union_by_name(
        select_measures(
            totals_df, produced="produced_counts", discards_reported="discarded_counts"
        ),
        select_measures(
            lines.explode_discards(logs, options.discard_order), discards_logged="count"
        ),
        select_measures(purchases_df, sold="item_bought"),
        select_measures(
            reported_df.filter(item.isin(*options.products)),
            sold_reported="item_bought",
        ),
        select_measures(match_counts_df, matches="count"),
        select_measures(
            match_counts_df.join(eligible_groups_df, "customer_group", "left_semi"),
            matches_reported="count",
        ),
        select_measures(batch_complaints_df, complained="complaints_count"),
        select_measures(
            batch_complaints_df.join(batch_keys_df, batch_keys_df.columns, "left_anti"),
            complained_lost="complaints_count",
        ),
        select_measures(
            ledger.join_batch_complaints(totals_df, batch_complaints_df),
            charged="complaints_count",
        ),
    )
    return measures_df.groupBy("item").agg(
        *(sum_or_zero(name).alias(name) for name in MEASURES)
    )
