"""Incrementally maintained defect ledger table."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.incremental.matching import MatchingJob
from tallymill.operators.joins import skew_join
from tallymill.operators.summaries import union_by_name, sum_by
from tallymill.plans.manufacturing import ledger, lines
from tallymill.plans.manufacturing.ledger import (
    BATCH_ITEM_KEYS,
    UNIT_BATCH_ITEM_KEYS,
    UNIT_ITEM_KEYS,
)
from tallymill.sources.actions import cached, run_concurrently
from tallymill.sources.stored import VersionedTable


class StoredDefectLedger(MatchingJob):
    """Incrementally update the defect ledger as production logs, invoices and complaints arrive.

    A complaint is counted once it, its invoice and a production log for its batch have all arrived.
    Each load looks up only its own invoices and batches, and appends deltas to each unit's totals.
    """

    inputs = ("production_logs", "invoices", "complaints")

    @cached_property
    def _charges(self) -> VersionedTable:
        schema = "batch_id string, item string, complaints_count bigint"
        return self._table(
            "charges", schema, col("batch_id"), partial(sum_by, keys=BATCH_ITEM_KEYS)
        )

    @cached_property
    def _logged(self) -> VersionedTable:
        schema = "production_unit_id string, batch_id string, item string"
        return self._table("logged", schema, col("batch_id"))

    @cached_property
    def _ledger(self) -> VersionedTable:
        key = col("production_unit_id")
        sum_by_unit_item = partial(sum_by, keys=UNIT_ITEM_KEYS)
        return self._table("ledger", ledger.LEDGER_SCHEMA, key, sum_by_unit_item)

    def read(self) -> DataFrame:
        return self._ledger.read()

    def _store(
        self,
        load_id: int,
        logs_df: DataFrame,
        invoices_df: DataFrame,
        complaints_df: DataFrame,
    ) -> None:
        with (
            cached(
                ledger.aggregate_batch_totals(lines.production_lines(logs_df))
            ) as batch_totals_df,
            cached(
                ledger.sum_complaint_quantity_by_batch(
                    self._new_matches(invoices_df, complaints_df)
                )
            ) as complaint_deltas_df,
        ):
            existing_keys_df = self._logged.read(
                near=union_by_name(batch_totals_df, complaint_deltas_df)
            )
            new_keys_df = (
                batch_totals_df.select(*UNIT_BATCH_ITEM_KEYS)
                .dropna(subset="batch_id")
                .subtract(existing_keys_df)
            )
            # Backfill a batch's complaint history when a unit first logs it, then add only deltas.
            complaint_totals_df = sum_by(
                union_by_name(
                    self._charges.read(near=batch_totals_df), complaint_deltas_df
                ),
                BATCH_ITEM_KEYS,
            )
            backfill_df = skew_join(new_keys_df, complaint_totals_df, BATCH_ITEM_KEYS)
            updates_df = skew_join(
                existing_keys_df, complaint_deltas_df, BATCH_ITEM_KEYS
            )
            self._ledger.append(
                load_id,
                ledger.build_unit_ledger(
                    union_by_name(batch_totals_df, backfill_df, updates_df)
                ),
            )
            run_concurrently(
                self.spark,
                partial(
                    self._charges.append,
                    load_id,
                    complaint_deltas_df.dropna(subset="batch_id"),
                ),
                partial(self._logged.append, load_id, new_keys_df),
            )
        self._keep(load_id, invoices_df, complaints_df)
