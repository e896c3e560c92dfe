"""Entry points that build one model from the extracts in ``data_dir``, overwrite its table and return its rows.

Tables are written to the warehouse of the lake at ``lake_dir``, or of a scratch lake if none is given. Staging
models are views, so they write nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.business import LEAD_TIME_DAYS
from martwright.models.dimensions import get_channel_usage
from martwright.models.history import build_product_versions
from martwright.models.marts import sort_by_net_margin
from martwright.models.star import Star
from martwright.operators.frames import cast_decimals_to_double
from martwright.sources.tables import read_raw
from martwright.storage.warehouse import Warehouse


def _build_model(star: Star, model_name: str, lake_dir: str | None) -> DataFrame:
    return cast_decimals_to_double(
        star.store(Warehouse.at(star.spark, lake_dir), [model_name])[model_name]
    )


def dim_product(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the product dimension, including each product's gross margin."""
    return _build_model(Star.over_extracts(spark, data_dir), "dim_product", lake_dir)


def dim_channel_usage(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the channel dimension and return it along with any order channels missing from it."""
    star = Star.over_extracts(spark, data_dir)
    return get_channel_usage(
        _build_model(star, "dim_channel", lake_dir), star["orders"]
    )


def dim_date(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the date dimension, covering the order history without gaps."""
    return _build_model(Star.over_extracts(spark, data_dir), "dim_date", lake_dir)


def fct_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the order-line fact table with revenue, marketplace fee, cost and net margin per line."""
    return _build_model(Star.over_extracts(spark, data_dir), "fct_orders", lake_dir)


def fct_inventory_snapshot(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the daily inventory fact table, flagging stock levels at or below their reorder point."""
    return _build_model(
        Star.over_extracts(spark, data_dir), "fct_inventory_snapshot", lake_dir
    )


def mart_sku_velocity(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    lead_time_days: int = LEAD_TIME_DAYS,
) -> DataFrame:
    """Build the mart of sales velocity, days of cover and stockout risk per product."""
    return _build_model(
        Star.over_extracts(spark, data_dir, lead_time_days),
        "mart_sku_velocity",
        lake_dir,
    )


def mart_channel_performance(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the mart of orders, revenue, fees, cost and net margin per channel, returned highest net margin first."""
    return sort_by_net_margin(
        _build_model(
            Star.over_extracts(spark, data_dir), "mart_channel_performance", lake_dir
        )
    )


def product_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the version history of each product's category, list price and cost."""
    versions = build_product_versions(read_raw(spark, data_dir, "products"))
    return cast_decimals_to_double(
        Warehouse.at(spark, lake_dir).save("product_history", versions)
    )


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned products with their gross margin."""
    return cast_decimals_to_double(Star.over_extracts(spark, data_dir)["stg_products"])


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned orders with their UTC order date."""
    return Star.over_extracts(spark, data_dir)["stg_orders"]


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned order lines, with null discounts defaulted to zero."""
    return cast_decimals_to_double(
        Star.over_extracts(spark, data_dir)["stg_order_items"]
    )


def stg_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned inventory snapshots, including those for unknown products."""
    return Star.over_extracts(spark, data_dir)["stg_inventory"]
