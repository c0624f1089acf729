"""Entry points of the manufacturing jobs."""

import posixpath
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.ranking import get_top_n
from tallymill.operators.summaries import pivot_sums
from tallymill.plans.manufacturing import (
    audits,
    batches,
    customers,
    ledger,
    lines,
    reports,
    units,
)
from tallymill.plans.manufacturing.lines import DISCARD_ORDER
from tallymill.plans.manufacturing.reconciliation import reconcile
from tallymill.sources.actions import run_concurrently
from tallymill.sources.files import REASON_COLUMN, read_tsv, write_table
from tallymill.sources.folders import materialize
from tallymill.sources.output import RunOutput, accepted, get_rejected_rows
from tallymill.sources.tables import SCHEMAS, read_table, read_tables
from tallymill.sources.views import create_inline_table

INPUTS = ("production_logs", "invoices", "complaints")

# Unit price of each product, in cents.
PRICES = (("rock", 300), ("paper", 50), ("scissor", 700))
PRICES_SCHEMA = "item string, cents bigint"


def _load_valid_tsv_inputs(
    output: RunOutput, discard_order: Sequence[str] = DISCARD_ORDER, **paths: str
) -> list[DataFrame]:
    """Load the named TSV inputs, quarantine invalid rows and return the valid ones.

    Each input is read and validated once, then materialized for reuse by both outputs.
    """

    def ingest(name: str) -> DataFrame:
        raw_df = read_tsv(output.spark, paths[name], SCHEMAS[name])
        validated_df = materialize(lines.validate_input(name, raw_df, discard_order))
        output.quarantine(get_rejected_rows(validated_df), name)
        return accepted(validated_df)

    return run_concurrently(output.spark, *(partial(ingest, name) for name in paths))


def _build_tsv_paths(data_dir: str, tsv_files: Sequence[str]) -> dict[str, str]:
    return {
        name: posixpath.join(data_dir, file)
        for name, file in zip(INPUTS, tsv_files, strict=True)
    }


def quality_reports_run(
    spark: SparkSession,
    production_path: str,
    invoices_path: str,
    complaints_path: str,
    output_dir: str,
    fail_on_rejects: bool = False,
    discard_order: Sequence[str] = DISCARD_ORDER,
    products: Sequence[str] = reports.PRODUCTS,
    count_from_item: str = reports.COUNTING_ITEM,
    in_parts: bool = False,
) -> DataFrame:
    """Write the three CSV reports from the three TSV inputs and return the written rows.

    `discard_order` is the item order of the logged discard entries. Report 2 shows `products`, and
    complaint counts for groups that bought `count_from_item`. With `in_parts`, each report is
    written in parallel as sorted part files. Output directories are fully overwritten, so the job
    is safe to rerun after any failure.
    """
    paths = dict(zip(INPUTS, (production_path, invoices_path, complaints_path)))
    output = RunOutput(spark, output_dir, fail_on_rejects)
    options = reports.ReportOptions(discard_order, products, count_from_item, in_parts)
    return reports.write_all_reports(
        *_load_valid_tsv_inputs(output, discard_order, **paths), output, options
    )


def quality_reconciliation_run(
    spark: SparkSession,
    production_path: str,
    invoices_path: str,
    complaints_path: str,
    output_dir: str,
    fail_on_rejects: bool = False,
    discard_order: Sequence[str] = DISCARD_ORDER,
    products: Sequence[str] = reports.PRODUCTS,
    count_from_item: str = reports.COUNTING_ITEM,
) -> DataFrame:
    """Reconcile TSV input totals with the reported, dropped and attributed totals per item.

    Pass the same files and options as the report run. Overwrites the `reconciliation` table.
    """
    paths = dict(zip(INPUTS, (production_path, invoices_path, complaints_path)))
    output = RunOutput(spark, output_dir, fail_on_rejects)
    options = reports.ReportOptions(discard_order, products, count_from_item)
    reconciliation_df = reconcile(
        *_load_valid_tsv_inputs(output, discard_order, **paths), options
    )
    return write_table(reconciliation_df, output.path("reconciliation"))


def explode_sales(
    spark: SparkSession,
    invoices_path: str,
    output_dir: str,
    fail_on_rejects: bool = False,
) -> DataFrame:
    """Explode TSV invoices into the `sale_lines` table, one row per item sold."""
    output = RunOutput(spark, output_dir, fail_on_rejects)
    (invoices,) = _load_valid_tsv_inputs(output, invoices=invoices_path)
    return write_table(lines.sale_lines(invoices), output.path("sale_lines"))


def explode_production(
    spark: SparkSession,
    production_path: str,
    output_dir: str,
    fail_on_rejects: bool = False,
    discard_order: Sequence[str] = DISCARD_ORDER,
) -> DataFrame:
    """Explode TSV production logs into the `production_lines` table, one row per item produced."""
    output = RunOutput(spark, output_dir, fail_on_rejects)
    (logs,) = _load_valid_tsv_inputs(
        output, discard_order, production_logs=production_path
    )
    production_df = lines.production_lines(logs, discard_order).drop(
        "discarded_by_name"
    )
    return write_table(production_df, output.path("production_lines"))


def _run_report(
    write_report: Callable[..., DataFrame],
    table_names: Sequence[str],
    data_dir: str,
    tsv_files: Sequence[str],
    output: RunOutput,
    discard_order: Sequence[str] = DISCARD_ORDER,
) -> DataFrame:
    """Write a report from the named Parquet or TSV inputs and quarantine invalid rows."""
    if tsv_files:
        paths = _build_tsv_paths(data_dir, tsv_files)
        return write_report(
            *_load_valid_tsv_inputs(
                output, discard_order, **{name: paths[name] for name in table_names}
            )
        )
    tables = read_tables(output.spark, data_dir, *table_names)
    validated_tables = {
        name: lines.validate_input(name, df, discard_order)
        for name, df in zip(table_names, tables)
    }
    rejects = {
        name: get_rejected_rows(df)
        for name, df in validated_tables.items()
        if REASON_COLUMN in df.columns
    }
    return output.produce(partial(write_report, *tables), **rejects)


def defect_rate_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fail_on_rejects: bool = False,
    tsv_files: Sequence[str] = (),
    discard_order: Sequence[str] = DISCARD_ORDER,
    in_parts: bool = False,
) -> DataFrame:
    """Write report 1: the defect rate (discards plus complaints) per production unit and item.

    To read TSV instead of Parquet, set `tsv_files` to the production, invoice and complaint file
    names in `data_dir`.
    """
    output = RunOutput(spark, output_dir, fail_on_rejects)

    def write_report(*tables: DataFrame) -> DataFrame:
        report_df = reports.compute_defect_rates(
            ledger.defect_ledger(*tables, discard_order)
        )
        return reports.DEFECT_RATES_FILE.write(report_df, output, in_parts).drop(
            "position"
        )

    return _run_report(write_report, INPUTS, data_dir, tsv_files, output, discard_order)


def customer_group_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fail_on_rejects: bool = False,
    tsv_files: Sequence[str] = (),
    products: Sequence[str] = reports.PRODUCTS,
    count_from_item: str = reports.COUNTING_ITEM,
) -> DataFrame:
    """Write report 2: complaint count and purchased quantity of each product per customer group.

    To read TSV instead of Parquet, set `tsv_files` to the production, invoice and complaint file
    names in `data_dir`.
    """
    output = RunOutput(spark, output_dir, fail_on_rejects)

    def write_report(invoices: DataFrame, complaints: DataFrame) -> DataFrame:
        summary_df = reports.summarize_group_items(
            invoices, ledger.match_sales_to_complaints(invoices, complaints)
        )
        report_df = reports.build_customer_group_report(
            summary_df, products, count_from_item
        )
        return reports.CUSTOMER_GROUPS_FILE.write(report_df, output).drop("position")

    return _run_report(
        write_report, ("invoices", "complaints"), data_dir, tsv_files, output
    )


def qa_detection_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fail_on_rejects: bool = False,
    tsv_files: Sequence[str] = (),
    discard_order: Sequence[str] = DISCARD_ORDER,
    in_parts: bool = False,
) -> DataFrame:
    """Write report 3: the percentage of each production unit's defects detected by QA.

    To read TSV instead of Parquet, set `tsv_files` to the production, invoice and complaint file
    names in `data_dir`.
    """
    output = RunOutput(spark, output_dir, fail_on_rejects)

    def write_report(*tables: DataFrame) -> DataFrame:
        report_df = reports.compute_qa_detection_rates(
            ledger.defect_ledger(*tables, discard_order)
        )
        return reports.QA_DETECTION_FILE.write(report_df, output, in_parts).drop(
            "position"
        )

    return _run_report(write_report, INPUTS, data_dir, tsv_files, output, discard_order)


def complaint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each complaint to its sale lines to identify the customer and batch."""
    invoices, complaints = read_tables(spark, data_dir, "invoices", "complaints")
    return ledger.explode_by_complaint(
        ledger.match_sales_to_complaints(invoices, complaints)
    )


def complained_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum complaint quantity per batch and item, including batches missing from the logs."""
    invoices, complaints = read_tables(spark, data_dir, "invoices", "complaints")
    return ledger.sum_complaint_quantity_by_batch(
        ledger.match_sales_to_complaints(invoices, complaints)
    )


def production_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum produced and discarded quantities per production unit, batch and item."""
    return ledger.aggregate_batch_totals(
        lines.production_lines(read_table(spark, data_dir, "production_logs"))
    )


def first_batches_preview(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the first `count` rows of production totals, sorted by batch, unit and item."""
    sort_columns = ["batch_id", "production_unit_id", "item"]
    totals_df = production_batch_totals(spark, data_dir)
    return get_top_n(
        totals_df.select(*sort_columns, "produced_counts", "discarded_counts"),
        sort_columns,
        count,
    )


def batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute produced, discarded and complaint quantities per production unit, batch and item."""
    return ledger.batch_quality(*read_tables(spark, data_dir, *INPUTS))


def defect_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the totals per production unit and item used by reports 1 and 3."""
    return ledger.defect_ledger(*read_tables(spark, data_dir, *INPUTS))


def complaints_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints matched to sale lines per customer group, including null customers."""
    invoices, complaints = read_tables(spark, data_dir, "invoices", "complaints")
    return reports.count_complaints_by_group(
        ledger.match_sales_to_complaints(invoices, complaints)
    )


def purchases_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchased quantity per customer group and item, including groups with no complaints."""
    return reports.sum_purchases_by_group(read_table(spark, data_dir, "invoices"))


def group_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchased quantity per customer group and item, with the group's complaint count."""
    invoices, complaints = read_tables(spark, data_dir, "invoices", "complaints")
    return reports.summarize_group_items(
        invoices, ledger.match_sales_to_complaints(invoices, complaints)
    )


def group_item_pivot(
    spark: SparkSession, data_dir: str, items: Sequence[str] = ()
) -> DataFrame:
    """Pivot complaint counts and purchased quantities by item, one row per customer group.

    Pass `items` to restrict the pivot values. This is required if the number of distinct items
    exceeds Spark's pivot limit.
    """
    measures = ["number_of_complaints", "item_bought"]
    summary_df = materialize(group_item_summary(spark, data_dir))
    return pivot_sums(summary_df, "customer_group", "item", measures, items or None)


def quality_stage_counts(
    spark: SparkSession,
    data_dir: str,
    tsv_files: Sequence[str] = (),
    discard_order: Sequence[str] = DISCARD_ORDER,
) -> DataFrame:
    """Count rows and keys at each stage to reconcile the reports with their inputs.

    To read TSV instead of Parquet, set `tsv_files` to the production, invoice and complaint file
    names in `data_dir`.
    """
    if not tsv_files:
        return audits.compute_stage_counts(
            *read_tables(spark, data_dir, *INPUTS), discard_order
        )
    paths = _build_tsv_paths(data_dir, tsv_files)
    tables = (accepted(read_tsv(spark, paths[name], SCHEMAS[name])) for name in INPUTS)
    return audits.compute_stage_counts(*tables, discard_order)


def quality_input_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the invoice and production log rows that fail validation."""
    rejected_df = audits.find_rejected_inputs(
        *read_tables(spark, data_dir, "production_logs", "invoices")
    )
    return RunOutput(spark, output_dir).quarantine(rejected_df, "quality_inputs")


def unmatched_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaints excluded from the reports and the stage at which each is dropped."""
    return audits.unmatched_complaints(*read_tables(spark, data_dir, *INPUTS))


def discard_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between discard counts parsed by position (as in the reports) and by name."""
    return audits.find_discard_order_conflicts(
        read_table(spark, data_dir, "production_logs")
    )


def defect_rate_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute defect rates with discards matched by name and complaints deduplicated.

    The complaint quantity of a shared batch is split evenly across its production units.
    """
    return units.compute_corrected_defect_rates(*read_tables(spark, data_dir, *INPUTS))


def worst_units_per_item(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the `count` production units with the highest defect rate for each item."""
    return units.rank_units_by_defect_rate(defect_ledger(spark, data_dir), count)


def defect_cost_inline_prices(
    spark: SparkSession, data_dir: str, prices: Sequence[tuple[str, int]] = PRICES
) -> DataFrame:
    """Compute defect costs per production unit from a price list of (item, cents) rows."""
    prices_df = create_inline_table(spark, prices, PRICES_SCHEMA)
    return units.compute_defect_costs(defect_ledger(spark, data_dir), prices_df)


def linked_unit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group production units connected by shared batches, and thus shared complaint attribution."""
    return units.find_connected_units(read_table(spark, data_dir, "production_logs"))


def approx_customers_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers who received each production unit's goods."""
    return units.estimate_customer_reach(
        *read_tables(spark, data_dir, "production_logs", "invoices")
    )


def batch_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remaining or oversold quantity per batch and item."""
    return batches.compute_stock_balance(
        *read_tables(spark, data_dir, "production_logs", "invoices")
    )


def recall_customers(
    spark: SparkSession, data_dir: str, tolerated_share: float = 0.25
) -> DataFrame:
    """List the customers to contact about batches whose defect rate exceeds `tolerated_share`."""
    return batches.build_recall_list(
        *read_tables(spark, data_dir, *INPUTS), tolerated_share
    )


def customer_complaint_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's complaint rate and the rate of their customer group."""
    return customers.compute_complaint_rates(
        *read_tables(spark, data_dir, "invoices", "complaints")
    )
