"""Inventory reports computed directly from the extracts in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.business import LEAD_TIME_DAYS
from martwright.inventory import replenishment, stockouts, timeline, valuation
from martwright.models.star import Star
from martwright.operators.frames import cast_decimals_to_double


def inventory_daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-filled stock position and its staleness for every product and day."""
    return cast_decimals_to_double(
        timeline.inventory_daily_filled(Star.over_extracts(spark, data_dir))
    )


def sku_velocity_history(
    spark: SparkSession, data_dir: str, lead_time_days: int = LEAD_TIME_DAYS
) -> DataFrame:
    """Return sales velocity, days of cover and stockout risk as of each snapshot date."""
    return cast_decimals_to_double(
        timeline.sku_velocity_history(
            Star.over_extracts(spark, data_dir, lead_time_days)
        )
    )


def stock_movement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each product's receipts and shrinkage from its stock counts and sales."""
    return cast_decimals_to_double(
        timeline.stock_movement_check(Star.over_extracts(spark, data_dir))
    )


def replenishment_policy(
    spark: SparkSession, data_dir: str, lead_time_days: int = LEAD_TIME_DAYS
) -> DataFrame:
    """Compute each product's reorder point and order-up-to level from its sales history."""
    return cast_decimals_to_double(
        replenishment.replenishment_policy(
            Star.over_extracts(spark, data_dir, lead_time_days)
        )
    )


def reorder_suggestions(
    spark: SparkSession, data_dir: str, lead_time_days: int = LEAD_TIME_DAYS
) -> DataFrame:
    """Return the products to reorder, with order quantities and costs."""
    return cast_decimals_to_double(
        replenishment.reorder_suggestions(
            Star.over_extracts(spark, data_dir, lead_time_days)
        )
    )


def purchase_priorities(
    spark: SparkSession, data_dir: str, lead_time_days: int = LEAD_TIME_DAYS
) -> DataFrame:
    """Rank reorder suggestions by urgency, with their cumulative cost."""
    return cast_decimals_to_double(
        replenishment.purchase_priorities(
            Star.over_extracts(spark, data_dir, lead_time_days)
        )
    )


def safety_stock(
    spark: SparkSession, data_dir: str, lead_time_days: int = LEAD_TIME_DAYS
) -> DataFrame:
    """Return reorder points adjusted for demand variability, alongside the warehouse's current reorder points."""
    return cast_decimals_to_double(
        replenishment.safety_stock(Star.over_extracts(spark, data_dir, lead_time_days))
    )


def lead_time_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's stockout risk under different supplier lead times."""
    return cast_decimals_to_double(
        replenishment.lead_time_sensitivity(Star.over_extracts(spark, data_dir))
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stockout periods and restock dates."""
    return cast_decimals_to_double(
        stockouts.stockout_episodes(Star.over_extracts(spark, data_dir))
    )


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the units and revenue lost to stockouts for each product."""
    return cast_decimals_to_double(
        stockouts.stockout_lost_sales(Star.over_extracts(spark, data_dir))
    )


def stockout_risk_backtest(
    spark: SparkSession, data_dir: str, lead_time_days: int = LEAD_TIME_DAYS
) -> DataFrame:
    """Compute the observed stockout rate within the lead time for each risk class."""
    return cast_decimals_to_double(
        stockouts.stockout_risk_backtest(
            Star.over_extracts(spark, data_dir, lead_time_days)
        )
    )


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory value, turnover and margin return on inventory per category and month."""
    return cast_decimals_to_double(
        valuation.inventory_turnover(Star.over_extracts(spark, data_dir))
    )


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with stock on hand but no recent sales."""
    return cast_decimals_to_double(
        valuation.dead_stock(Star.over_extracts(spark, data_dir))
    )


def stock_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each product's on-hand inventory."""
    return cast_decimals_to_double(
        valuation.stock_aging(Star.over_extracts(spark, data_dir))
    )
