"""Streaming jobs over JSON order lines."""

from functools import cached_property

from pyspark.sql import DataFrame

from tallymill.functions.product_lists import PRODUCT_SCHEMA
from tallymill.plans.orders import items
from tallymill.sources.stored import VersionedTable
from tallymill.streaming.job import IncrementalLoadJob


class LiveOrderItems(IncrementalLoadJob):
    """Explode incoming orders into an append-only item table and quarantine invalid lines."""

    inputs = ("order_feed",)

    @cached_property
    def _items(self) -> VersionedTable:
        return self._table(
            "order_items", f"session_id string, order_id string, {PRODUCT_SCHEMA}"
        )

    def read(self) -> DataFrame:
        return self._items.read()

    def _checked(self, name: str, df: DataFrame) -> DataFrame:
        return items.validate_orders(df)

    def _rejected(self, df: DataFrame) -> DataFrame:
        return items.get_rejected_lines(df)

    def _store(self, load_id: int, orders: DataFrame) -> None:
        self._items.append(load_id, items.explode_products(orders))
