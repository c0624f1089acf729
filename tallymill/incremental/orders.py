"""Stored tables built from JSON order files, where an order may be resent multiple times."""

from functools import cached_property, partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, unix_date

from tallymill.functions.product_lists import PRODUCT_SCHEMA
from tallymill.operators.joins import skew_join
from tallymill.operators.ranking import greatest_per_key
from tallymill.operators.summaries import sum_by
from tallymill.plans.orders import channels, feed, history, items, versions
from tallymill.sources.actions import cached
from tallymill.sources.folders import scratch_scope
from tallymill.sources.stored import ROWS_PER_FILE, VersionedTable
from tallymill.streaming.job import IncrementalLoadJob


class OrderVersionsJob(IncrementalLoadJob):
    """Base job for order versions. Accepts orders that have an ID and pass lenient validation."""

    inputs = ("order_feed",)
    # Fields the job requires in addition to the standard ones.
    further_fields: ClassVar[tuple[str, ...]] = ()

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        fail_on_rejects: bool = False,
        rows_per_file: int = ROWS_PER_FILE,
        schema: str = feed.ORDER_SCHEMA,
    ):
        super().__init__(spark, store, fail_on_rejects, rows_per_file)
        self.schema = schema

    def _checked(self, name: str, rows: DataFrame) -> DataFrame:
        return versions.validate_keyed_orders(rows, self.schema, self.further_fields)

    def _rejected(self, rows: DataFrame) -> DataFrame:
        return items.get_rejected_lines(rows)


class StoredOrderItems(OrderVersionsJob):
    """Upsert orders into a table of order items, keeping the latest version of each order.

    An order's products are stored in one nested column, so a new version replaces all products of
    the previous one, regardless of their count. The raw line is kept as a tiebreaker.
    """

    @cached_property
    def _orders(self) -> VersionedTable:
        schema = (
            "order_id string, session_id string, updated_at string, line string, "
            f"products array<struct<position int, {PRODUCT_SCHEMA}>>"
        )
        return self._table("orders", schema, col("order_id"), versions.current_versions)

    def read(self) -> DataFrame:
        products = self._orders.read().select("*", inline("products"))
        return products.select(*versions.CURRENT_ITEM_COLUMNS)

    def _store(self, load_id: int, orders: DataFrame) -> None:
        self._orders.append(load_id, items.nest_products(orders))


class StoredChannelSales(OrderVersionsJob):
    """Maintain daily sales and shipping fees per channel, retracting superseded order versions.

    The contribution of each order's current version is stored in a separate table. A load looks up
    its orders there and rewrites only the affected days. `schema` may be `infer`.
    """

    further_fields = channels.FIELDS

    @cached_property
    def _orders(self) -> VersionedTable:
        schema = (
            f"order_id string, updated_at string, line string, {channels.SALES_SCHEMA}"
        )
        return self._table("orders", schema, col("order_id"), versions.current_versions)

    @cached_property
    def _sales(self) -> VersionedTable:
        schema = f"{channels.SALES_SCHEMA}, magnitudes array<bigint>"
        return self._table("sales", schema, unix_date("sales_day"), file_per_key=True)

    def read(self) -> DataFrame:
        return sum_by(self._sales.read().drop("magnitudes"), channels.DAY_CHANNEL_KEYS)

    def _store(self, load_id: int, orders: DataFrame) -> None:
        with cached(
            versions.current_versions(channels.compute_order_sales(orders))
        ) as incoming:
            existing = self._orders.read(near=incoming).join(
                incoming, "order_id", "left_semi"
            )
            current = versions.current_versions(existing.unionByName(incoming))
            with cached(channels.compute_sales_deltas(existing, current)) as deltas:
                self._sales.merge(load_id, deltas, channels.summed_sales)
            self._orders.append(load_id, incoming)


class StoredOrderHistory(OrderVersionsJob):
    """Store every order version with its validity period and the quantities added and removed.

    A load recomputes history only for the orders it contains, inserting late-arriving versions
    between the existing ones. Changed rows are appended as revisions.
    """

    @cached_property
    def _history(self) -> VersionedTable:
        keep_latest = partial(
            greatest_per_key, keys=["order_id", "version"], order_by=["revision"]
        )
        return self._table(
            "history",
            f"{history.HISTORY_SCHEMA}, revision bigint",
            col("order_id"),
            keep_latest,
        )

    def read(self) -> DataFrame:
        return self._history.read().drop("line", "basket", "revision")

    def _store(self, load_id: int, orders: DataFrame) -> None:
        incoming = history.extract_baskets(orders)
        order_ids = orders.select("order_id").distinct()
        existing = skew_join(
            self._history.read(near=order_ids), order_ids, ["order_id"], "left_semi"
        )
        with scratch_scope():
            rebuilt = history.build_order_history(
                existing.select(*incoming.columns).union(incoming).distinct()
            )
            changed = rebuilt.subtract(existing.select(*rebuilt.columns))
            self._history.append(load_id, changed.withColumn("revision", lit(load_id)))
