"""Build the three quality reports and write them as CSV files."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallymill.functions.fields import get_id_prefix
from tallymill.functions.measures import percent
from tallymill.operators.ordered import add_running_totals
from tallymill.operators.summaries import build_unique_column_names, union_by_name
from tallymill.plans.manufacturing import ledger
from tallymill.plans.manufacturing.lines import (
    DISCARD_ORDER,
    production_lines,
    sale_lines,
)
from tallymill.sources.actions import run_concurrently
from tallymill.sources.files import read_csv_report, write_csv
from tallymill.sources.folders import materialize
from tallymill.sources.output import RunOutput

PRODUCTS = ("rock", "paper", "scissor")
COUNTING_ITEM = "paper"
# Maps column names to CSV headers where the two differ.
_HEADERS = {
    "production_unit_id": "PRODUCTION_UNIT_ID",
    "items": "ITEMS",
    "customer_group": "Customer_Group",
    "number_of_complaints": "Number_of_complaints",
    "percent_detected_defects_by_qa": "percent_detected_defects_by_QA",
}


class ReportOptions(NamedTuple):
    """Input parsing and output options for the reports.

    `discard_order` is the item order of the logged discard entries. Report 2 shows `products`, and
    complaint counts for groups that bought `count_from_item` (all groups if it is empty). With
    `in_parts`, each report is written in parallel as sorted part files instead of a single file.
    """

    discard_order: Sequence[str] = DISCARD_ORDER
    products: Sequence[str] = PRODUCTS
    count_from_item: str | None = COUNTING_ITEM
    in_parts: bool = False


class ReportFile(NamedTuple):
    """The output folder and sort order of a report's CSV file."""

    folder: str
    order_by: tuple[str, ...]

    def write(
        self, report_df: DataFrame, output: RunOutput, in_parts: bool = False
    ) -> DataFrame:
        """Overwrite the report and return the written rows, numbered by `position`."""
        path = output.path(self.folder)
        order_by = [_HEADERS[name] for name in self.order_by]
        write_csv(
            report_df.withColumnsRenamed(_HEADERS),
            path,
            order_by,
            single_file=not in_parts,
        )
        written_df = read_csv_report(report_df.sparkSession, path, report_df.schema)
        return (
            add_running_totals(written_df, self.order_by, position=lit(1))
            if in_parts
            else written_df
        )


DEFECT_RATES_FILE = ReportFile("report1", ("production_unit_id", "items"))
CUSTOMER_GROUPS_FILE = ReportFile("report2", ("customer_group",))
QA_DETECTION_FILE = ReportFile("report3", ("production_unit_id",))


def defect_percent() -> Column:
    """Return a ledger row's discarded plus complaint quantity as a percentage of its output."""
    return percent("discarded_total", "produced_total").alias("defect_percent")


def compute_defect_rates(ledger_df: DataFrame) -> DataFrame:
    """Build report 1: the defect rate per production unit and item."""
    return ledger_df.select(
        "production_unit_id", col("item").alias("items"), defect_percent()
    )


def compute_qa_detection_rates(ledger_df: DataFrame) -> DataFrame:
    """Build report 3: the percentage of each production unit's defects detected by QA."""
    detection_rate = percent(F.sum("discarded_by_qa"), F.sum("discarded_total"))
    return ledger_df.groupBy("production_unit_id").agg(
        detection_rate.alias("percent_detected_defects_by_qa")
    )


def customer_group() -> Column:
    """Derive the customer group from the `customer_id` prefix."""
    return get_id_prefix(col("customer_id")).alias("customer_group")


def sum_purchases_by_group(invoices: DataFrame) -> DataFrame:
    """Sum purchased quantity per customer group and item."""
    total_quantity = F.sum("quantity").alias("item_bought")
    return sale_lines(invoices).groupBy(customer_group(), "item").agg(total_quantity)


def count_complaints_by_group(complained: DataFrame) -> DataFrame:
    """Count complaints per customer group, once for each matching sale line.

    Expects the output of `match_sales_to_complaints`.
    """
    complaint_count = F.sum("complaint_rows").alias("number_of_complaints")
    return complained.groupBy(customer_group()).agg(complaint_count)


def summarize_group_items(invoices: DataFrame, complained: DataFrame) -> DataFrame:
    """Join per-item purchases to group complaint counts, dropping groups with no complaints."""
    joined_df = sum_purchases_by_group(invoices).join(
        count_complaints_by_group(complained), "customer_group"
    )
    return joined_df.select(
        "customer_group", "item", "number_of_complaints", "item_bought"
    )


def _build_bought_column_names(products: Sequence[str]) -> dict[str, str]:
    labels = build_unique_column_names(
        ["rocks" if name == "rock" else name for name in products]
    )
    return {
        name: f"{label}_bought"
        for name, label in zip(products, labels.values(), strict=True)
    }


def build_customer_group_report(
    items: DataFrame,
    products: Sequence[str] = PRODUCTS,
    count_from_item: str | None = COUNTING_ITEM,
) -> DataFrame:
    """Build report 2: complaint count and purchased quantity of each product per customer group.

    Expects the output of `summarize_group_items`. The complaint count is null for groups that did
    not buy `count_from_item`. Pass None to include the count for every group.
    """

    def get_item_value(item: str | None, column: str) -> Column:
        return F.max(column if item is None else when(col("item") == item, col(column)))

    return items.groupBy("customer_group").agg(
        get_item_value(count_from_item or None, "number_of_complaints").alias(
            "number_of_complaints"
        ),
        *(
            get_item_value(product, "item_bought").alias(alias)
            for product, alias in _build_bought_column_names(products).items()
        ),
    )


def write_all_reports(
    logs: DataFrame,
    invoices: DataFrame,
    complaints: DataFrame,
    output: RunOutput,
    options: ReportOptions,
) -> DataFrame:
    """Write the three reports from one join of invoices and complaints, and return their rows."""
    matched_sales_df = materialize(
        ledger.match_sales_to_complaints(invoices, complaints).drop("invoice_id")
    )

    def write_report(file: ReportFile, report_df: DataFrame) -> DataFrame:
        return file.write(report_df, output, options.in_parts).withColumn(
            "report", lit(file.folder)
        )

    def write_unit_reports() -> DataFrame:
        totals_df = ledger.aggregate_batch_totals(
            production_lines(logs, options.discard_order)
        )
        batch_quality_df = ledger.join_batch_complaints(
            totals_df, ledger.sum_complaint_quantity_by_batch(matched_sales_df)
        )
        ledger_df = materialize(ledger.build_unit_ledger(batch_quality_df))
        rates_df = write_report(DEFECT_RATES_FILE, compute_defect_rates(ledger_df))
        return union_by_name(
            rates_df,
            write_report(QA_DETECTION_FILE, compute_qa_detection_rates(ledger_df)),
        )

    def write_customer_group_report() -> DataFrame:
        summary_df = summarize_group_items(invoices, matched_sales_df)
        report_df = build_customer_group_report(
            summary_df, options.products, options.count_from_item
        )
        return write_report(CUSTOMER_GROUPS_FILE, report_df)

    return union_by_name(
        *run_concurrently(output.spark, write_unit_reports, write_customer_group_report)
    ).select(
        "report",
        "position",
        "production_unit_id",
        "items",
        coalesce("defect_percent", "percent_detected_defects_by_qa").alias(
            "percentage"
        ),
        "customer_group",
        "number_of_complaints",
        *_build_bought_column_names(options.products).values(),
    )
