"""Maintain the velocity mart from a stream of order lines."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, greatest
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from martwright.business import LEAD_TIME_DAYS, LONG_WINDOW_DAYS, validate_lead_time
from martwright.concurrency import run_concurrently
from martwright.models import marts
from martwright.models.dimensions import dim_channel
from martwright.models.facts import fct_orders
from martwright.models.staging import stg_order_items
from martwright.models.star import Star
from martwright.operators.key_ranges import near_keys
from martwright.storage.lake import Lake
from martwright.storage.scratch import staged
from martwright.storage.versions import Versions
from martwright.streaming.job import StreamJob, create_batch_writer
from martwright.streaming.lines import deduplicate_valid_lines

_TOTALS_SCHEMA = (
    "sku string, order_date date, quantity bigint, line_net_margin decimal(38,2)"
)


class SkuVelocity(StreamJob):
    """Writes a new velocity mart after each micro-batch. Orders, products and stock are snapshotted on the first run.

    Running totals are persisted between batches: per product, one row for each day of the long window and one for
    all earlier days, which can never re-enter a window. The mart is fully rebuilt from these totals, because a new
    latest sale date shifts the windows of every product.
    """

    name = "sku_velocity"

    def __init__(
        self,
        lake: Lake,
        data_dir: str,
        files_per_batch: int | None = None,
        lead_time_days: int = LEAD_TIME_DAYS,
    ) -> None:
        super().__init__(lake, data_dir, files_per_batch)
        self._lead_time_days = validate_lead_time(lead_time_days)
        self._totals = Versions(
            self.spark, self.path("totals"), StructType.fromDDL(_TOTALS_SCHEMA)
        )

    @cached_property
    def _fixed(self) -> dict[str, DataFrame]:
        star = Star.over_extracts(self.spark, self.data_dir)
        static_tables = {
            "products": star["dim_product"],
            "orders": star["stg_orders"].orderBy("order_id"),
            "stock": marts.get_latest_stock(star["stg_inventory"]),
        }

        def get_or_create_snapshot(name: str) -> DataFrame:
            snapshot = Versions(self.spark, self.path(name), static_tables[name].schema)
            snapshot.write(0, static_tables[name])
            return snapshot.latest()

        return run_concurrently(self.spark, static_tables, get_or_create_snapshot)

    @cached_property
    def _marts(self) -> Versions:
        return Versions(self.spark, self.path("mart"), self._mart().schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        lines = stg_order_items(deduplicate_valid_lines(self.raw_stream("order_items")))
        return {"mart": create_batch_writer(lines, self._apply).outputMode("update")}

    def _apply(self, new_lines: DataFrame, batch_id: int) -> None:
        # Staging consumes the whole batch even if no order matches, which the state store needs in order to commit.
        with staged(new_lines) as lines:
            orders = self._fixed["orders"].filter(near_keys(lines, "order_id"))
            new_sales = fct_orders(
                lines, orders, self._fixed["products"], dim_channel(self.spark)
            )
            self._totals.write(
                batch_id,
                _update_running_totals(self._totals.latest(before=batch_id), new_sales),
            )
        self._marts.write(batch_id, self._mart())

    def _mart(self) -> DataFrame:
        products = self._fixed["products"]
        stock = self._fixed["stock"]
        return marts.mart_sku_velocity(
            products, self._totals.latest(), stock, self._lead_time_days
        )

    def result(self) -> DataFrame:
        """Return the velocity mart for the order lines processed so far."""
        return self._marts.latest() if self._marts.numbers() else self._mart()


def _update_running_totals(totals: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Roll up expired days into one row per product and add the new sales to the running totals."""
    last_expired_day = date_sub(marts.get_last_sale_date(totals), LONG_WINDOW_DAYS)
    return (
        totals.withColumn("order_date", greatest("order_date", last_expired_day))
        .unionByName(new_sales.select(*marts.VELOCITY_INPUTS))
        .groupBy("sku", "order_date")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("line_net_margin").alias("line_net_margin"),
        )
    )
