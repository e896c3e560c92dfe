"""Entry points that train and apply the models directly on the extracts in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.business import LEAD_TIME_DAYS
from martwright.learning import (
    categories,
    elasticity,
    forecast,
    segments,
    smoothing,
    stockouts,
)
from martwright.models.star import Star
from martwright.operators.frames import cast_decimals_to_double


def demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each SKU's weekly demand using its best-fitting smoothing factor."""
    return cast_decimals_to_double(
        smoothing.demand_smoothing(Star.over_extracts(spark, data_dir))
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each SKU's unit sales for the next 28 days and backtest on the last 28."""
    return cast_decimals_to_double(
        forecast.demand_forecast(Star.over_extracts(spark, data_dir))
    )


def stockout_prediction(
    spark: SparkSession, data_dir: str, lead_time_days: int = LEAD_TIME_DAYS
) -> DataFrame:
    """Return each SKU's probability of a stockout within the lead time, along with the actual outcome."""
    return cast_decimals_to_double(
        stockouts.stockout_prediction(
            Star.over_extracts(spark, data_dir, lead_time_days)
        )
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of weekly retail demand per category."""
    return cast_decimals_to_double(
        elasticity.price_elasticity(Star.over_extracts(spark, data_dir))
    )


def sku_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster SKUs by volume, price, wholesale share and discount share."""
    return cast_decimals_to_double(
        segments.sku_segments(Star.over_extracts(spark, data_dir))
    )


def category_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every product using a model trained on the titles of correctly categorized products."""
    return cast_decimals_to_double(
        categories.category_suggestion(Star.over_extracts(spark, data_dir))
    )
