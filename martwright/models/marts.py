"""Data marts for SKU sales velocity and stockout risk, and for profitability by sales channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    desc,
    lit,
    max_by,
    try_divide,
    when,
)

from martwright import business
from martwright.business import LEAD_TIME_DAYS, LONG_WINDOW_DAYS, SHORT_WINDOW_DAYS
from martwright.functions.amounts import zero_if_null, rounded_ratio, total
from martwright.operators.frames import aggregate_as_scalar, union_by_name

VELOCITY_INPUTS = ("sku", "order_date", "quantity", "line_net_margin")

# Maps each profit and loss measure to the order-line fact column it sums.
PROFIT_AND_LOSS_MEASURES = {
    "units": "quantity",
    "gross_revenue": "line_gross",
    "marketplace_fees": "channel_fee",
    "cogs": "line_cost",
    "net_margin": "line_net_margin",
}


def get_last_sale_date(sales: DataFrame) -> Column:
    """Return the latest sale date. Trailing windows end on it so that results on historical data are reproducible."""
    return aggregate_as_scalar(sales, F.max("order_date"))


def days_of_cover() -> Column:
    """Compute the days ``on_hand_units`` lasts at the ``units_28d`` rate; null without recent sales or a stock count."""
    return rounded_ratio(
        col("on_hand_units").cast("long") * LONG_WINDOW_DAYS, "units_28d", 1
    )


def stockout_risk(lead_time_days: int | Column) -> Column:
    """Classify stockout risk: reorder if stock runs out within the lead time, watch if within twice the lead time.

    A product with recent sales but no stock count is classified as healthy; a data quality check reports these.
    """
    cover_days = try_divide("on_hand_units", col("units_28d") / float(LONG_WINDOW_DAYS))
    return (
        when(col("units_28d") == 0, business.NO_RECENT_SALES)
        .when(cover_days < lead_time_days, business.REORDER_NOW)
        .when(cover_days < 2 * lead_time_days, business.WATCH)
        .otherwise(business.HEALTHY)
    )


def get_latest_stock(inventory: DataFrame) -> DataFrame:
    """Return the latest inventory snapshot for each product, even if its counts are null."""
    return inventory.groupBy("sku").agg(
        F.max("snapshot_date").alias("snapshot_date"),
        max_by("on_hand_units", "snapshot_date").alias("on_hand_units"),
        max_by("reorder_point", "snapshot_date").alias("reorder_point"),
    )


def mart_sku_velocity(
    products: DataFrame,
    sales: DataFrame,
    inventory: DataFrame,
    lead_time_days: int = LEAD_TIME_DAYS,
) -> DataFrame:
    """Build one row per product with recent and lifetime sales, latest stock, days of cover and stockout risk.

    ``sales`` needs only ``VELOCITY_INPUTS`` and may be pre-aggregated. It is read twice, so it should be materialized.
    Both facts are aggregated to one row per product before any join.
    """
    age_days = col("age_days")
    sales_by_sku = (
        sales.withColumn("age_days", datediff(get_last_sale_date(sales), "order_date"))
        .groupBy("sku")
        .agg(
            total("quantity", where=age_days < SHORT_WINDOW_DAYS).alias("units_7d"),
            total("quantity", where=age_days < LONG_WINDOW_DAYS).alias("units_28d"),
            F.sum("quantity").alias("units_lifetime"),
            F.sum("line_net_margin").alias("net_margin_lifetime"),
        )
    )
    measure_columns = sales_by_sku.columns[1:]
    return (
        products.join(sales_by_sku, "sku", "left")
        .join(get_latest_stock(inventory), "sku", "left")
        .withColumns({name: zero_if_null(name) for name in measure_columns})
        .select(
            "sku",
            "category",
            "title",
            "msrp",
            *measure_columns,
            rounded_ratio("units_28d", lit(LONG_WINDOW_DAYS), 3).alias(
                "avg_daily_velocity_28d"
            ),
            "on_hand_units",
            "reorder_point",
            days_of_cover().alias("days_of_cover"),
            stockout_risk(lead_time_days).alias("stockout_risk"),
        )
    )


def mart_channel_performance(
    sales: DataFrame, is_materialized: bool = False
) -> DataFrame:
    """Aggregate orders, units, revenue, fees, cost of goods and net margin by channel.

    The distinct count shuffles one row per order. If ``sales`` is materialized, order IDs and measures are scanned
    separately so that those rows carry no partial sums.
    """
    if is_materialized:
        sales = union_by_name(
            [
                sales.select("channel", "order_id"),
                sales.select("channel", *PROFIT_AND_LOSS_MEASURES.values()),
            ]
        )
    sum_exprs = (
        F.sum(column).alias(measure)
        for measure, column in PROFIT_AND_LOSS_MEASURES.items()
    )
    return (
        sales.groupBy("channel")
        .agg(count_distinct("order_id").alias("orders"), *sum_exprs)
        .withColumn(
            "net_margin_pct", rounded_ratio(col("net_margin") * 100, "gross_revenue", 1)
        )
    )


def sort_by_net_margin(channel_performance: DataFrame) -> DataFrame:
    """Sort the channel mart by descending net margin for serving, since stored tables are unordered."""
    return channel_performance.orderBy(desc("net_margin"), "channel")
