"""Validate invoices and production logs and explode them into one row per item.

A row with a malformed item map yields no output rows. Duplicate rows and entries are preserved.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when, zeroifnull

from tallymill.functions import item_maps
from tallymill.sources.output import add_reject_reason

# Item order of the logged discard entries. The reports match discards by position, not by name.
DISCARD_ORDER = ("scissor", "paper", "rock")


def sale_lines(invoices: DataFrame) -> DataFrame:
    """Explode valid invoices into one row per item sold."""
    summary = col("items_summary")
    entry = col("entry")
    # Validate inside the generator so the predicate is not pushed down below a selective join.
    entries = when(item_maps.is_item_map(summary), item_maps.split_entries(summary))
    return invoices.withColumn("entry", explode(entries)).select(
        "invoice_id",
        "customer_id",
        item_maps.get_entry_name(entry).alias("item"),
        item_maps.get_entry_count(entry).alias("quantity"),
        "batch_id",
    )


def production_lines(
    logs: DataFrame, discard_order: Sequence[str] = DISCARD_ORDER
) -> DataFrame:
    """Explode valid log rows into one row per item produced, with discards by position and name.

    `discarded_count` comes from the entry at the item's index in `discard_order`, regardless of the
    entry's name, and is 0 for unlisted items. `discarded_by_name` comes from the last entry with
    the item's name, and is 0 if there is none.
    """
    item = col("item")
    entry = col("entry")
    discards = col("discards")
    positional_counts = (
        when(item == name, item_maps.get_count_by_index(discards, index))
        for index, name in enumerate(discard_order)
    )
    return (
        logs.filter(_get_production_reject_reason(discard_order).isNull())
        .withColumn("discards", item_maps.split_entries(col("items_discarded")))
        .withColumn("entry", explode(item_maps.split_entries(col("items_produced"))))
        .withColumn("item", item_maps.get_entry_name(entry))
        .select(
            "production_unit_id",
            "batch_id",
            "item",
            item_maps.get_entry_count(entry).alias("produced_count"),
            coalesce(*positional_counts, lit(0)).alias("discarded_count"),
            zeroifnull(item_maps.get_count_by_name(discards, item)).alias(
                "discarded_by_name"
            ),
        )
    )


def explode_discards(
    logs: DataFrame, discard_order: Sequence[str] = DISCARD_ORDER
) -> DataFrame:
    """Explode valid log rows into one row per discard entry, with its name (`item`) and `count`."""
    entry = col("entry")
    return (
        logs.filter(_get_production_reject_reason(discard_order).isNull())
        .select(explode(item_maps.split_entries(col("items_discarded"))).alias("entry"))
        .select(
            item_maps.get_entry_name(entry).alias("item"),
            item_maps.get_entry_count(entry).alias("count"),
        )
    )


def validate_input(
    table_name: str, df: DataFrame, discard_order: Sequence[str] = DISCARD_ORDER
) -> DataFrame:
    """Set `reason` to each row's first validation failure, if any.

    Tables other than invoices and production logs are returned unchanged.
    """
    if table_name == "invoices":
        return add_reject_reason(
            df, when(~item_maps.is_item_map(col("items_summary")), "bad_summary")
        )
    return (
        add_reject_reason(df, _get_production_reject_reason(discard_order))
        if table_name == "production_logs"
        else df
    )


def _get_production_reject_reason(discard_order: Sequence[str]) -> Column:
    produced = col("items_produced")
    discards = col("items_discarded")
    reason = (
        when(~item_maps.is_item_map(produced), "bad_produced")
        .when(~item_maps.is_item_map(discards), "bad_discarded")
        .when(item_maps.has_entries(discards, len(discard_order)), None)
    )
    for index, name in enumerate(discard_order):
        is_entry_missing = ~item_maps.has_entries(discards, index + 1)
        reason = reason.when(
            is_entry_missing & item_maps.has_item(produced, name), "too_few_discards"
        )
    return reason
