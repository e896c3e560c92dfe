"""Inventory valuation: turnover, dead stock and aging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lag,
    least,
    lit,
    max_by,
    when,
)

from martwright.business import LONG_WINDOW_DAYS
from martwright.functions.amounts import ratio, total
from martwright.functions.dates import month_start, year_month
from martwright.inventory.timeline import (
    STOCK_COUNT_COLUMNS,
    sku_date_window,
    counted,
    with_units_sold,
)
from martwright.models.marts import get_last_sale_date, get_latest_stock
from martwright.models.star import Star
from martwright.operators.frames import aggregate_as_scalar
from martwright.storage.scratch import materialize


def inventory_turnover(star: Star) -> DataFrame:
    """Compute average stock value at cost, COGS, net margin, turnover and margin return by month and category."""
    monthly_stock = (
        counted(star["fct_inventory_snapshot"])
        .groupBy("sku", month_start("snapshot_date").alias("month"))
        .agg(avg(greatest("on_hand_units", lit(0))).alias("mean_units"))
    )
    monthly_sales = (
        star["fct_orders"]
        .groupBy("sku", month_start("order_date").alias("month"))
        .agg(
            F.sum("line_cost").alias("cogs"),
            F.sum("line_net_margin").alias("net_margin"),
        )
    )
    return (
        monthly_stock.join(monthly_sales, ["sku", "month"], "left")
        .join(star["dim_product"].filter(col("unit_cost") > 0), "sku")
        .groupBy(year_month("month").alias("year_month"), "category")
        .agg(
            count("*").alias("skus"),
            F.sum(col("mean_units") * col("unit_cost")).alias("avg_stock_value"),
            total("cogs").alias("cogs"),
            total("net_margin").alias("net_margin"),
        )
        .withColumn("turnover", ratio("cogs", "avg_stock_value"))
        .withColumn("margin_return", ratio("net_margin", "avg_stock_value"))
    )


def dead_stock(star: Star) -> DataFrame:
    """Return in-stock SKUs with no sales in the long velocity window, along with their stock value at cost."""
    last_sales = materialize(
        star["fct_orders"].groupBy("sku").agg(F.max("order_date").alias("order_date"))
    )
    idle_days = col("idle_days")
    return (
        get_latest_stock(star["fct_inventory_snapshot"])
        .filter(col("on_hand_units") > 0)
        .join(star["dim_product"], "sku")
        .join(last_sales, "sku", "left")
        .select(
            "sku",
            "category",
            "on_hand_units",
            col("order_date").alias("last_sale_date"),
            datediff(get_last_sale_date(last_sales), "order_date").alias("idle_days"),
            (col("on_hand_units") * col("unit_cost")).alias("stock_value"),
        )
        .filter(idle_days.isNull() | (idle_days >= LONG_WINDOW_DAYS))
    )


def stock_aging(star: Star, period_days: int = LONG_WINDOW_DAYS) -> DataFrame:
    """Bucket each SKU's latest stock by age: ``fresh`` (under one period), ``aging`` (under two), ``old`` or undated.

    Assumes FIFO, so on-hand stock comes from the most recent receipts, which are inferred from consecutive counts.
    For a newly launched SKU (first counted after the earliest count in the data, with no prior sales), opening stock is
    treated as received on its first count. Other opening stock is undated until that count is two periods old, then old.
    """
    stock = counted(star.reusable("fct_inventory_snapshot", *STOCK_COUNT_COLUMNS))
    age = col("age_days")
    on_hand = col("on_hand_units")
    snapshot_date = col("snapshot_date")
    is_launch = (snapshot_date > aggregate_as_scalar(stock, F.min(snapshot_date))) & (
        col("sold") == col("sold_that_day")
    )
    total_supply = on_hand + col("sold")
    prev_supply = coalesce(
        lag(total_supply).over(sku_date_window()),
        when(col("is_launch"), 0),
        total_supply,
    )
    products = (
        with_units_sold(stock, star["fct_orders"], sold=None, sold_that_day=1)
        .withColumn("is_launch", is_launch)
        .withColumn("receipt", greatest(total_supply - prev_supply, lit(0)))
        .withColumn(
            "age_days",
            datediff(
                F.max(snapshot_date).over(Window.partitionBy("sku")), snapshot_date
            ),
        )
        .groupBy("sku")
        .agg(
            F.max(snapshot_date).alias("snapshot_date"),
            max_by(on_hand, snapshot_date).alias("on_hand_units"),
            total("receipt", where=age < period_days).alias("in_one_period"),
            total("receipt", where=age < 2 * period_days).alias("in_two_periods"),
            (F.max(age) >= 2 * period_days).alias("is_long_counted"),
        )
    )
    fresh_units = least(on_hand, "in_one_period")
    fresh_or_aging_units = least(on_hand, "in_two_periods")
    old_units = when(col("is_long_counted"), on_hand - fresh_or_aging_units).otherwise(
        0
    )
    return (
        products.filter(on_hand > 0)
        .join(star["dim_product"], "sku")
        .select(
            "sku",
            snapshot_date,
            on_hand,
            fresh_units.alias("fresh_units"),
            (fresh_or_aging_units - fresh_units).alias("aging_units"),
            old_units.alias("old_units"),
            (on_hand - fresh_or_aging_units - old_units).alias("undated_units"),
            (old_units * col("unit_cost")).alias("old_stock_value"),
        )
    )
