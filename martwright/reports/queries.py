"""Sales reports computed directly from the extracts in ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.models.star import Star
from martwright.operators.frames import cast_decimals_to_double
from martwright.reports import assortment, estimates, margins, restatements, trends


def daily_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and trailing revenue per channel and calendar day."""
    return cast_decimals_to_double(
        trends.daily_channel_sales(Star.over_extracts(spark, data_dir))
    )


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's sales by month of year with its overall average."""
    return cast_decimals_to_double(
        trends.category_seasonality(Star.over_extracts(spark, data_dir))
    )


def order_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each channel's daily order count."""
    return cast_decimals_to_double(
        trends.order_volume_anomalies(Star.over_extracts(spark, data_dir))
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each channel's month-over-month revenue change by cause."""
    return cast_decimals_to_double(
        trends.revenue_bridge(Star.over_extracts(spark, data_dir))
    )


def margin_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit and loss by month, channel and category, with all subtotals."""
    return cast_decimals_to_double(
        margins.margin_subtotals(Star.over_extracts(spark, data_dir))
    )


def discount_band_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realized price and margin by channel and discount band."""
    return cast_decimals_to_double(
        margins.discount_band_margin(Star.over_extracts(spark, data_dir))
    )


def loss_making_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that lose money on a channel."""
    return cast_decimals_to_double(
        margins.loss_making_listings(Star.over_extracts(spark, data_dir))
    )


def margin_at_historical_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare margins at current cost with margins at the cost known at order time."""
    return cast_decimals_to_double(
        margins.margin_at_historical_cost(Star.over_extracts(spark, data_dir))
    )


def top_skus_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs per channel and month, with their previous month's rank."""
    return cast_decimals_to_double(
        assortment.top_skus_by_channel(Star.over_extracts(spark, data_dir))
    )


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all SKUs by revenue and assign each to class A, B or C."""
    return cast_decimals_to_double(
        assortment.sku_abc_classes(Star.over_extracts(spark, data_dir))
    )


def state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, order value and the top category per destination state."""
    return cast_decimals_to_double(
        assortment.state_sales(Star.over_extracts(spark, data_dir))
    )


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose price is an outlier for the product, e.g. due to a misplaced decimal point."""
    return cast_decimals_to_double(
        assortment.price_outlier_lines(Star.over_extracts(spark, data_dir))
    )


def approx_active_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products sold in each trailing 28-day window."""
    return cast_decimals_to_double(
        estimates.approx_active_assortment(Star.over_extracts(spark, data_dir))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per channel and month."""
    return cast_decimals_to_double(
        estimates.approx_order_value_quantiles(Star.over_extracts(spark, data_dir))
    )


def approx_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for a large share of units in the raw order lines."""
    return cast_decimals_to_double(
        estimates.approx_bestsellers(Star.over_extracts(spark, data_dir))
    )


def replay_month_end_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's monthly results as of every month end, for auditing later restatements."""
    return cast_decimals_to_double(
        restatements.replay_month_end_reports(Star.over_extracts(spark, data_dir))
    )
