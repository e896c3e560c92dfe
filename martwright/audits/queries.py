"""Audit queries that run directly on the extracts in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.audits import catalog, feeds, landing_zone, lines
from martwright.models.star import Star
from martwright.operators.frames import cast_decimals_to_double


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines excluded from the fact table by a missing order, missing product or unknown channel."""
    return cast_decimals_to_double(
        lines.orphan_order_lines(Star.over_extracts(spark, data_dir))
    )


def orphan_sku_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelt SKUs to catalog products and report the affected revenue."""
    return cast_decimals_to_double(
        lines.orphan_sku_matches(Star.over_extracts(spark, data_dir))
    )


def price_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw prices by format and repair outcome."""
    return cast_decimals_to_double(
        lines.price_repair_audit(Star.over_extracts(spark, data_dir))
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw order lines with the fact table, attributing dropped lines to the step that removed them."""
    return cast_decimals_to_double(
        lines.revenue_reconciliation(Star.over_extracts(spark, data_dir))
    )


def late_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving sales by order date and channel."""
    return cast_decimals_to_double(
        lines.late_revenue_by_day(Star.over_extracts(spark, data_dir))
    )


def feed_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a marketplace or connector delivered few or no rows."""
    return cast_decimals_to_double(
        feeds.feed_stalls(Star.over_extracts(spark, data_dir))
    )


def stock_count_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each product's stock counts are current, stale or missing entirely."""
    return cast_decimals_to_double(
        feeds.stock_count_coverage(Star.over_extracts(spark, data_dir))
    )


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected raw rows by entity, connector and reason."""
    return cast_decimals_to_double(
        landing_zone.rejection_summary(Star.over_extracts(spark, data_dir))
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys whose duplicate raw rows have conflicting values."""
    return cast_decimals_to_double(
        landing_zone.duplicate_key_conflicts(Star.over_extracts(spark, data_dir))
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column, using approximate distinct counts."""
    return cast_decimals_to_double(
        landing_zone.approx_column_profile(Star.over_extracts(spark, data_dir))
    )


def product_margin_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose cost or margin is outside the catalog's valid range."""
    return cast_decimals_to_double(
        catalog.product_margin_audit(Star.over_extracts(spark, data_dir))
    )


def stable_sku_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a deterministic colour slot, size slot and planned price for each SKU."""
    return cast_decimals_to_double(
        catalog.stable_sku_attributes(Star.over_extracts(spark, data_dir))
    )
