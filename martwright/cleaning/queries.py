"""Cleaning queries that read ``data_dir``, write to ``lake_dir`` (a scratch lake by default) and return the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.cleaning import defects
from martwright.cleaning.rules import ORDER_ITEMS, ORDERS
from martwright.operators.frames import cast_decimals_to_double
from martwright.sources.tables import read_raw
from martwright.storage.lake import CLEAN, QUARANTINE, Lake

CORRUPTED_LAYER = "spoiled"


def quarantine_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid order lines and return them with their raw values and rejection reasons."""
    rejected_df = ORDER_ITEMS.quarantined(read_raw(spark, data_dir, "order_items"))
    return Lake.at(spark, lake_dir).write(QUARANTINE, "order_items", rejected_df)


def inject_line_defects(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rates: defects.DefectRates = defects.DEFAULT_DEFECT_RATES,
    seed: int = defects.DEFAULT_SEED,
) -> DataFrame:
    """Write corrupted copies of the clean orders and lines, and return the lines with clean and corrupted values."""
    lake = Lake.at(spark, lake_dir)
    orders = ORDERS.clean(read_raw(spark, data_dir, "orders"))
    lines = ORDER_ITEMS.clean(read_raw(spark, data_dir, "order_items"))
    corrupted_tables = {
        "orders": defects.corrupt_orders(orders, rates, seed),
        "order_items": defects.corrupt_lines(lines, rates, seed),
    }
    return cast_decimals_to_double(
        lake.write_all(CORRUPTED_LAYER, corrupted_tables)["order_items"]
    )
