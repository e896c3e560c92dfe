"""Freshness and volume audits for daily feeds. These are separate checks because missing rows fail no expectation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    median,
    nullif,
    row_number,
    sequence,
    when,
)

from martwright.business import CHANNELS, SHORT_WINDOW_DAYS
from martwright.functions.amounts import zero_if_null
from martwright.functions.dates import utc_date
from martwright.functions.parsing import normalize_code
from martwright.inventory.timeline import counted
from martwright.models.star import Star
from martwright.operators.frames import aggregate_as_scalar, union_by_name
from martwright.storage.scratch import materialize

_FEED_KEY = ("entity", "feed")


def feed_stalls(star: Star, shortfall_factor: int = 5) -> DataFrame:
    """Find periods of consecutive days when a feed's row count was below its baseline divided by ``shortfall_factor``.

    The baseline is the median over days with at least one row, so an outage is reported however long it lasts.

    Orders have one feed per marketplace; order lines and stock counts have one per connector. Products are excluded
    because they are only sent on change. A stall ``is_open`` if it lasts until the latest run of any feed.
    """
    daily_counts = materialize(_count_daily_feed_rows(star))
    last_run_date = aggregate_as_scalar(daily_counts, F.max("delivered_on"))
    feed_window = Window.partitionBy(*_FEED_KEY)
    day = col("day")
    gap_filled_counts = (
        daily_counts.withColumn(
            "next_delivery",
            lead("delivered_on").over(feed_window.orderBy("delivered_on")),
        )
        .withColumn(
            "quiet_until", coalesce(date_sub("next_delivery", 1), last_run_date)
        )
        .withColumn("day", explode(sequence("delivered_on", "quiet_until")))
        .withColumn("rows", when(day == col("delivered_on"), col("count")).otherwise(0))
        .withColumn("usual_rows", median(nullif("rows", lit(0))).over(feed_window))
    )
    return (
        gap_filled_counts.filter(col("rows") * shortfall_factor < col("usual_rows"))
        # Gaps and islands: the date minus its row number is constant across consecutive stalled days.
        .withColumn("stall", date_sub(day, row_number().over(feed_window.orderBy(day))))
        .groupBy(*_FEED_KEY, "stall")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            count("*").alias("days"),
            F.sum("rows").alias("delivered_rows"),
            F.sum("usual_rows").alias("usual_rows"),
        )
        .withColumn("is_open", col("last_day") == last_run_date)
        .drop("stall")
    )


def _count_daily_feed_rows(star: Star) -> DataFrame:
    """Count raw rows per feed and delivery date."""
    channel = normalize_code(col("channel"))
    feeds = {
        "orders": star.raw("orders")
        .filter(channel.isin(*CHANNELS))
        .withColumn("feed", channel),
        "order_items": star.raw("order_items").withColumn("feed", col("_source")),
        "inventory_snapshots": star.raw("inventory_snapshots").withColumn(
            "feed", col("_source")
        ),
    }
    feed_rows = union_by_name(
        raw_df.select(
            lit(entity).alias("entity"),
            "feed",
            utc_date("_extracted_at").alias("delivered_on"),
        )
        for entity, raw_df in feeds.items()
    )
    return feed_rows.groupBy(*_FEED_KEY, "delivered_on").count()


def stock_count_coverage(
    star: Star, stale_after_days: int = SHORT_WINDOW_DAYS
) -> DataFrame:
    """Report each product's stock count coverage and status: ``current``, ``stale`` or ``never_counted``.

    The velocity mart uses a count regardless of its age and treats products without one as healthy. This audit
    identifies the products whose risk class is therefore unreliable.
    """
    first_date = col("first_count")
    last_date = col("last_count")
    days_since_count = col("silent_days")
    snapshot_stats = materialize(
        counted(star["fct_inventory_snapshot"])
        .groupBy("sku")
        .agg(
            F.min("snapshot_date").alias("first_count"),
            F.max("snapshot_date").alias("last_count"),
            count("*").alias("counted_days"),
        )
    )
    status = (
        when(last_date.isNull(), "never_counted")
        .when(days_since_count > stale_after_days, "stale")
        .otherwise("current")
    )
    return (
        star["dim_product"]
        .join(snapshot_stats, "sku", "left")
        .withColumn(
            "silent_days",
            datediff(aggregate_as_scalar(snapshot_stats, F.max(last_date)), last_date),
        )
        .select(
            "sku",
            status.alias("status"),
            first_date,
            last_date,
            zero_if_null("counted_days").alias("counted_days"),
            (datediff(last_date, first_date) + 1 - col("counted_days")).alias(
                "missed_days"
            ),
            days_since_count,
        )
    )
