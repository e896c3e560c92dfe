"""Maintain the star schema by merging each batch, for histories that are too large to rebuild daily."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from martwright.business import LEAD_TIME_DAYS
from martwright.cleaning.rules import INVENTORY
from martwright.concurrency import run_concurrently
from martwright.incremental.clean_table import CleanTable
from martwright.incremental.order_fact import FACT_INPUTS, OrderFact
from martwright.incremental.rollup import Rollup
from martwright.models.marts import mart_sku_velocity
from martwright.models.star import Star
from martwright.storage.lake import INCREMENTAL, Lake


class MergedTables:
    """Incrementally maintained tables: the four clean entities, the order-line fact and daily sales per product.

    They always match a full refresh of the same input, but are stored separately from the refresh's tables.
    """

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self._fact = OrderFact.in_lake(lake)
        self._stock = CleanTable(
            lake.spark, lake.path(INCREMENTAL, INVENTORY.entity), INVENTORY
        )
        self._daily_sales = Rollup(
            lake.spark,
            lake.path(INCREMENTAL, "daily_sales"),
            source=self._fact.table,
            group=["order_date", "sku"],
            sums={"quantity": "bigint", "line_net_margin": "decimal(38,2)"},
        )

    def merge(self, raw_dfs: Mapping[str, DataFrame]) -> None:
        """Merge a batch of raw rows for the four entities. If interrupted, retry with the same batch."""
        run_concurrently(
            self._lake.spark,
            (self._merge_sales, self._merge_stock),
            lambda merge_fn: merge_fn(raw_dfs),
        )

    def star(self, lead_time_days: int = LEAD_TIME_DAYS) -> Star:
        """Return the star schema for reports and checks. The velocity mart reads daily sales, not the fact table."""

        def build_sku_velocity() -> DataFrame:
            sales_df = self._daily_sales.table.read()
            return mart_sku_velocity(
                star["dim_product"], sales_df, star.current_stock(), lead_time_days
            )

        table_loaders = {
            "products": self._fact.products.read,
            "orders": self._fact.orders.read,
            "order_items": self._fact.lines.read,
            "inventory_snapshots": self._stock.read,
            "fct_orders": self._fact.table.read,
            "mart_sku_velocity": build_sku_velocity,
        }
        star = Star(
            self._lake.spark,
            _raise_raw_unavailable,
            self._lake.categories,
            lead_time_days,
            table_loaders,
        )
        return star

    def _merge_sales(self, raw_dfs: Mapping[str, DataFrame]) -> None:
        self._fact.apply({entity: raw_dfs[entity] for entity in FACT_INPUTS})
        self._daily_sales.catch_up()

    def _merge_stock(self, raw_dfs: Mapping[str, DataFrame]) -> None:
        self._stock.merge(raw_dfs[INVENTORY.entity])


def _raise_raw_unavailable(entity: str) -> DataFrame:
    raise LookupError(
        f"merges keep no raw {entity}; run this on the extracts or on a refreshed lake"
    )
