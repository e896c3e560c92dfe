"""Streaming jobs over inventory snapshots, handling late, duplicate and corrected records."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit
from pyspark.sql.streaming import DataStreamWriter

from martwright.cleaning.rules import INVENTORY
from martwright.incremental.clean_table import CleanTable
from martwright.models.facts import below_reorder_point
from martwright.operators.dedup import deduplicate_by_key
from martwright.operators.frames import union_by_name
from martwright.storage.keyed import KeyedTable
from martwright.storage.scratch import staged
from martwright.streaming.job import (
    StreamJob,
    create_batch_writer,
    create_upsert_writer,
)

_ALERT_SCHEMA = "sku string, alert_date date, on_hand_units int, reorder_point int, cleared_date date"


class LatestInventory(StreamJob):
    """Maintains each product's latest snapshot by date. The state is one row per product."""

    name = "latest_inventory"

    @cached_property
    def _positions(self) -> DataFrame:
        snapshots = INVENTORY.valid(self.raw_stream("inventory_snapshots"))
        return deduplicate_by_key(
            snapshots, ["sku"], ["snapshot_date", *INVENTORY.precedence]
        ).select(
            "sku",
            "snapshot_date",
            "on_hand_units",
            "reorder_point",
            below_reorder_point().alias("below_reorder_point"),
        )

    @cached_property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path("positions"), ["sku"], self._positions.schema
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"positions": create_upsert_writer(self._table, self._positions)}

    def result(self) -> DataFrame:
        """Return the current stock position of each product."""
        return self._table.read()


def reorder_alerts(snapshots: DataFrame) -> DataFrame:
    """Return one row for each time a product's stock fell to its reorder point, with the date it recovered."""
    sku_window = Window.partitionBy("sku").orderBy("snapshot_date")
    return (
        snapshots.dropna(subset=["on_hand_units", "reorder_point"])
        .withColumn("is_low", below_reorder_point())
        .withColumn("was_low", lag("is_low", default=False).over(sku_window))
        .filter(col("is_low") != col("was_low"))
        .withColumn("cleared_date", lead("snapshot_date").over(sku_window))
        .filter("is_low")
        .select(
            "sku",
            col("snapshot_date").alias("alert_date"),
            "on_hand_units",
            "reorder_point",
            "cleared_date",
        )
    )


class ReorderAlerts(StreamJob):
    """Updates ``reorder_alerts`` incrementally. A late-arriving snapshot can add, shift or delete an alert.

    A product's alerts are recomputed only from its earliest changed date, so older snapshots are never read.
    Alerts cleared before that date are final.
    """

    name = "reorder_alerts"

    @cached_property
    def _snapshots(self) -> CleanTable:
        return CleanTable(self.spark, self.path("snapshots"), INVENTORY)

    @cached_property
    def _alerts(self) -> KeyedTable:
        key = ["sku", "alert_date"]
        return KeyedTable(
            self.spark,
            self.path("alerts"),
            key,
            _ALERT_SCHEMA,
            sorted_by="cleared_date",
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "alerts": create_batch_writer(
                self.raw_stream("inventory_snapshots"), self._apply
            )
        }

    def _apply(self, batch: DataFrame, _batch_id: int) -> None:
        version = self._snapshots.merge(batch)
        last_version = self._alerts.version()
        if last_version < 0:
            self._alerts.upsert(version, reorder_alerts(self._snapshots.read()))
            return
        changes = (
            self._snapshots.changed_keys(last_version)
            .groupBy("sku")
            .agg(F.min("snapshot_date").alias("since"))
        )
        with staged(changes) as changed_skus:
            self._rework(version, changed_skus)

    def _rework(self, version: int, changed_skus: DataFrame) -> None:
        since = col("since")
        snapshot_date = col("snapshot_date")
        cleared_date = col("cleared_date")
        # Use a literal rather than a subquery so the date filter is pushed down to both scans.
        min_date = lit(changed_skus.agg(F.min(since)).first()[0])
        candidate_alerts = self._alerts.read().filter(
            cleared_date.isNull() | (cleared_date >= min_date)
        )
        affected_alerts = candidate_alerts.join(changed_skus, "sku").filter(
            coalesce(cleared_date, since) >= since
        )
        # An alert that was open on the first changed date represents all the low-stock snapshots before that date.
        open_alerts = affected_alerts.withColumnRenamed(
            "alert_date", "snapshot_date"
        ).filter(snapshot_date < since)
        recent_df = self._snapshots.read().filter(snapshot_date >= min_date)
        snapshots = union_by_name(
            [
                open_alerts,
                recent_df.join(changed_skus, "sku").filter(snapshot_date >= since),
            ]
        )
        self._alerts.replace(version, affected_alerts, reorder_alerts(snapshots))

    def result(self) -> DataFrame:
        """Return all alerts, both open and cleared."""
        return self._alerts.read()
