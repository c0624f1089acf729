"""Incrementally join complaints to invoices as new rows arrive on both sides."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.plans.manufacturing.ledger import match_sales_to_complaints
from tallymill.plans.manufacturing.lines import validate_input
from tallymill.sources.actions import run_concurrently
from tallymill.sources.stored import VersionedTable
from tallymill.sources.tables import SCHEMAS
from tallymill.streaming.job import IncrementalLoadJob


class MatchingJob(IncrementalLoadJob):
    """Base job that matches each complaint to its sale line in the first load where both exist.

    Either side can arrive arbitrarily late, so both are retained indefinitely. A stream-stream join
    would hold them in executor state, with all rows of a hot invoice in one task. Instead they are
    stored in tables sorted by invoice id, and each load reads only the files covering its own ids.
    """

    @cached_property
    def _invoices(self) -> VersionedTable:
        return self._table("invoices", SCHEMAS["invoices"], col("invoice_id"))

    @cached_property
    def _complaints(self) -> VersionedTable:
        return self._table("complaints", SCHEMAS["complaints"], col("invoice_id"))

    def _checked(self, name: str, rows: DataFrame) -> DataFrame:
        return validate_input(name, rows)

    def _new_matches(
        self, invoices_df: DataFrame, complaints_df: DataFrame
    ) -> DataFrame:
        """Return sale lines with their count of new `complaint_rows`. Valid only before `_keep`."""
        invoices_df = _filter_non_null_invoice_ids(invoices_df)
        complaints_df = _filter_non_null_invoice_ids(complaints_df)
        candidate_invoices_df = self._invoices.read(near=complaints_df).unionByName(
            invoices_df
        )
        stored_complaints_df = self._complaints.read(near=invoices_df)
        return match_sales_to_complaints(candidate_invoices_df, complaints_df).union(
            match_sales_to_complaints(invoices_df, stored_complaints_df)
        )

    def _keep(
        self, load_id: int, invoices_df: DataFrame, complaints_df: DataFrame
    ) -> None:
        """Persist a load for future joins. Call only after writing all updates from its matches."""
        run_concurrently(
            self.spark,
            partial(
                self._invoices.append,
                load_id,
                _filter_non_null_invoice_ids(invoices_df),
            ),
            partial(
                self._complaints.append,
                load_id,
                _filter_non_null_invoice_ids(complaints_df),
            ),
        )


def _filter_non_null_invoice_ids(df: DataFrame) -> DataFrame:
    return df.filter(col("invoice_id").isNotNull())
