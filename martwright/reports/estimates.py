"""Approximate metrics from mergeable sketches and partial aggregates, at a fraction of the cost of exact results."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
)

from martwright.business import CHANNELS, LONG_WINDOW_DAYS
from martwright.cleaning.rules import ORDER_ITEMS
from martwright.functions.amounts import zero_if_null
from martwright.functions.dates import month_start, year_month
from martwright.functions.keys import distinct_sketch
from martwright.models.star import Star
from martwright.operators.frames import aggregate_as_scalar
from martwright.reports.trends import build_channel_calendar
from martwright.storage.scratch import materialize

ALL_CHANNELS = "all"
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_assortment(star: Star) -> DataFrame:
    """Estimate the number of distinct SKUs sold in the trailing 28 days for each day, per channel and overall.

    Order lines are aggregated once into one HyperLogLog sketch per day and channel. Only the sketches, not the lines,
    are exploded across the rolling windows that contain them.
    """
    daily_sketches_df = (
        star["fct_orders"]
        .groupBy("order_date", "channel")
        .agg(count("*").alias("lines"), distinct_sketch(col("sku")).alias("skus"))
    )
    rolling_counts_df = (
        daily_sketches_df.withColumn(
            "last_window", date_add("order_date", LONG_WINDOW_DAYS - 1)
        )
        .withColumn("date_day", explode(sequence("order_date", "last_window")))
        .withColumn("channel", explode(array("channel", lit(ALL_CHANNELS))))
        .groupBy("date_day", "channel")
        .agg(
            F.sum("lines").alias("lines"),
            hll_sketch_estimate(hll_union_agg("skus")).alias("skus"),
        )
    )
    return (
        build_channel_calendar(star["dim_date"], [*CHANNELS, ALL_CHANNELS])
        .join(rolling_counts_df, ["date_day", "channel"], "left")
        .select(
            "date_day",
            "channel",
            zero_if_null("lines").alias("lines_28d"),
            zero_if_null("skus").alias("approx_skus_28d"),
        )
    )


def approx_order_value_quantiles(star: Star, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 order value per channel and month, with relative rank error up to 1/``accuracy``."""
    orders_df = (
        star["fct_orders"]
        .groupBy("channel", month_start("order_date").alias("month"), "order_id")
        .agg(F.sum("line_gross").cast("double").alias("value"))
    )
    summary_df = orders_df.groupBy("channel", "month").agg(
        count("*").alias("orders"),
        percentile_approx("value", list(_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_cols = (
        get("quantiles", index).alias(name) for index, name in enumerate(_QUANTILES)
    )
    return summary_df.select(
        "channel", year_month("month").alias("year_month"), "orders", *quantile_cols
    )


def approx_bestsellers(star: Star, min_share: Decimal = Decimal("0.005")) -> DataFrame:
    """Return the products with at least ``min_share`` of all units in the raw order lines.

    The result is approximate only because it skips deduplication and all joins. A single scan is partially
    aggregated by SKU in each task, and only the partial sums are shuffled.
    """
    lines_df = ORDER_ITEMS.valid(star.raw("order_items"))
    sku_units_df = materialize(
        lines_df.groupBy("sku").agg(F.sum("quantity").alias("approx_units"))
    )
    with_total_df = sku_units_df.withColumn(
        "total_units", aggregate_as_scalar(sku_units_df, F.sum("approx_units"))
    )
    return with_total_df.filter(
        col("approx_units") >= col("total_units") * lit(min_share)
    )
