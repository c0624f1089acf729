"""Streaming jobs over complaints and invoices."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallymill.incremental.matching import MatchingJob
from tallymill.operators.joins import skew_join
from tallymill.operators.summaries import sum_by
from tallymill.plans.manufacturing import ledger, lines, reports
from tallymill.sources.actions import cached
from tallymill.sources.folders import materialize, scratch_scope
from tallymill.sources.output import RunOutput, accepted, get_rejected_rows
from tallymill.sources.stored import VersionedTable

# Static inputs are recorded as a load that precedes the first micro-batch.
_INITIAL_LOAD_ID = -1


class LiveDefectRates(MatchingJob):
    """Maintain defect rates by joining streaming complaints to static invoices and logs.

    On first start, invoices are stored sorted by ID, and logs are aggregated and sorted by
    production batch. Each micro-batch then looks up only the invoices and production batches it
    references, and appends its complaint quantities to the ledger.
    """

    inputs = ("production_logs", "invoices", "complaints")
    complete_inputs = ("production_logs", "invoices")

    @cached_property
    def _batches(self) -> VersionedTable:
        return self._table("batches", ledger.BATCH_TOTALS_SCHEMA, col("batch_id"))

    @cached_property
    def _ledger(self) -> VersionedTable:
        key = col("production_unit_id")
        combine = partial(sum_by, keys=ledger.UNIT_ITEM_KEYS)
        return self._table("ledger", ledger.LEDGER_SCHEMA, key, combine)

    def read(self) -> DataFrame:
        return self._ledger.read().select(
            *ledger.UNIT_ITEM_KEYS, "complaints_by_cust", reports.defect_percent()
        )

    def prepare(self, logs: DataFrame, invoices: DataFrame) -> None:
        """Store the static inputs and initial rates once. Must be called before `apply`."""
        if self._ledger.has_applied(_INITIAL_LOAD_ID):
            return
        with scratch_scope():
            logs, invoices = map(
                materialize, map(self._checked, self.inputs, (logs, invoices))
            )
            output = RunOutput(self.spark, self.store, self.fail_on_rejects)
            invoices_with_id = accepted(invoices).dropna(subset="invoice_id")
            write_invoices = partial(
                self._invoices.append, _INITIAL_LOAD_ID, invoices_with_id
            )
            output.produce(
                write_invoices,
                production_logs=get_rejected_rows(logs),
                invoices=get_rejected_rows(invoices),
            )
            self._batches.append(
                _INITIAL_LOAD_ID,
                ledger.aggregate_batch_totals(lines.production_lines(accepted(logs))),
            )
        self._ledger.append(
            _INITIAL_LOAD_ID, ledger.build_unit_ledger(self._batches.read())
        )

    def _store(self, load_id: int, complaints: DataFrame) -> None:
        matches = ledger.match_sales_to_complaints(
            self._invoices.read(near=complaints), complaints
        )
        with cached(
            ledger.sum_complaint_quantity_by_batch(matches).dropna(subset="batch_id")
        ) as complaint_totals:
            batches = self._batches.read(near=complaint_totals).select(
                *ledger.UNIT_BATCH_ITEM_KEYS
            )
            self._ledger.append(
                load_id,
                ledger.build_unit_ledger(
                    skew_join(batches, complaint_totals, ledger.BATCH_ITEM_KEYS)
                ),
            )

    def _writer(
        self, logs: DataFrame, invoices: DataFrame, complaints: DataFrame
    ) -> DataStreamWriter:
        self.prepare(logs, invoices)
        return super()._writer(complaints)


class LiveComplaintMatches(MatchingJob):
    """Match complaints to their customer and batch via invoices, regardless of arrival order."""

    inputs = ("invoices", "complaints")

    @cached_property
    def _matches(self) -> VersionedTable:
        return self._table("matches", ledger.MATCHES_SCHEMA)

    def read(self) -> DataFrame:
        return self._matches.read()

    def _store(self, load_id: int, invoices: DataFrame, complaints: DataFrame) -> None:
        self._matches.append(
            load_id,
            ledger.explode_by_complaint(self._new_matches(invoices, complaints)),
        )
        self._keep(load_id, invoices, complaints)
