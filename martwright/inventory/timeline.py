"""Daily inventory and sales time series per SKU."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    unix_date,
)

from martwright.business import LONG_WINDOW_DAYS, SHORT_WINDOW_DAYS
from martwright.functions.amounts import zero_if_null, total
from martwright.models.marts import days_of_cover, stockout_risk
from martwright.models.star import Star
from martwright.operators.frames import aggregate_as_scalar, union_by_name

STOCK_COUNT_COLUMNS = ("snapshot_date", "sku", "on_hand_units")


def sku_date_window() -> WindowSpec:
    """Return a window partitioned by SKU and ordered by snapshot date."""
    return Window.partitionBy("sku").orderBy("snapshot_date")


def counted(stock: DataFrame) -> DataFrame:
    """Filter inventory snapshots to rows with a non-null ``on_hand_units``."""
    return stock.filter(col("on_hand_units").isNotNull())


def last_snapshot_day(stock: DataFrame) -> Column:
    """Return the latest snapshot date across all SKUs as a scalar column."""
    return aggregate_as_scalar(stock, F.max("snapshot_date"))


def daily_units(sales: DataFrame) -> DataFrame:
    """Aggregate ``units`` sold by SKU and ``order_date``."""
    return sales.groupBy("sku", "order_date").agg(F.sum("quantity").alias("units"))


def with_units_sold(
    stock: DataFrame, sales: DataFrame, **window_days: int | None
) -> DataFrame:
    """Add one column per keyword with units sold in the N days ending on the snapshot date (None for all history).

    Daily sales are unioned with the snapshots, and each rolling sum is the difference of two cumulative sums. A sliding
    window would re-aggregate its entire frame for every row.
    """

    def cumulative_units(days_ago: int) -> Column:
        date_window = Window.partitionBy("sku").orderBy(unix_date("snapshot_date"))
        return zero_if_null(
            F.sum("units").over(
                date_window.rangeBetween(Window.unboundedPreceding, -days_ago)
            )
        )

    daily_sales = daily_units(sales).withColumnRenamed("order_date", "snapshot_date")
    rolling_sums = {
        name: (
            cumulative_units(0) - cumulative_units(days)
            if days
            else cumulative_units(0)
        )
        for name, days in window_days.items()
    }
    return (
        union_by_name([stock, daily_sales])
        .withColumns(rolling_sums)
        .filter(col("units").isNull())
        .drop("units")
    )


def compute_daily_velocity(
    stock: DataFrame, sales: DataFrame, lead_time_days: int
) -> DataFrame:
    """Compute the velocity mart metrics as of each snapshot date."""
    stock_counts = stock.select(*STOCK_COUNT_COLUMNS)
    history = with_units_sold(
        stock_counts, sales, units_7d=SHORT_WINDOW_DAYS, units_28d=LONG_WINDOW_DAYS
    )
    return history.withColumns(
        {
            "days_of_cover": days_of_cover(),
            "stockout_risk": stockout_risk(lead_time_days),
        }
    )


def sku_velocity_history(star: Star) -> DataFrame:
    """Return velocity, days of cover and stockout risk per SKU and snapshot date."""
    return compute_daily_velocity(
        star["fct_inventory_snapshot"], star["fct_orders"], star.lead_time_days
    )


def inventory_daily_filled(star: Star) -> DataFrame:
    """Forward-fill each SKU's stock position daily from its first count, adding the days since the latest count."""
    position_cols = ("on_hand_units", "reorder_point", "below_reorder_point")
    stock = star.reusable(
        "fct_inventory_snapshot", "snapshot_date", "sku", *position_cols
    )
    return (
        counted(stock)
        .withColumn("next_count", lead("snapshot_date").over(sku_date_window()))
        .withColumn(
            "stands_until",
            coalesce(date_sub("next_count", 1), last_snapshot_day(stock)),
        )
        .withColumn(
            "age_days",
            explode(sequence(lit(0), datediff("stands_until", "snapshot_date"))),
        )
        .select(
            "sku",
            date_add("snapshot_date", "age_days").alias("stock_date"),
            *position_cols,
            "age_days",
        )
    )


def build_stock_count_intervals(star: Star) -> DataFrame:
    """Return one row per pair of consecutive counts of a SKU, with ``opening`` stock, units ``sold`` and a residual.

    ``residual`` is the closing stock minus the expected stock (``opening - sold``).
    """
    stock_counts = counted(star["fct_inventory_snapshot"]).select(*STOCK_COUNT_COLUMNS)
    return (
        with_units_sold(stock_counts, star["fct_orders"], sold_so_far=None)
        .withColumns(
            {
                "opening": lag("on_hand_units").over(sku_date_window()),
                "sold": col("sold_so_far") - lag("sold_so_far").over(sku_date_window()),
            }
        )
        .filter(col("opening").isNotNull())
        .withColumn("residual", col("sold") + col("on_hand_units") - col("opening"))
    )


def stock_movement_check(star: Star) -> DataFrame:
    """Reconcile each SKU's change in stock against sales, inferred receipts and shrinkage.

    Between consecutive counts, a surplus over the expected stock is treated as received and a shortfall as missing.
    """
    residual = col("residual")
    return (
        build_stock_count_intervals(star)
        .groupBy("sku")
        .agg(
            min_by("opening", "snapshot_date").alias("opening_units"),
            max_by("on_hand_units", "snapshot_date").alias("closing_units"),
            F.sum("sold").alias("sold_units"),
            total(residual, where=residual > 0).alias("received_units"),
            total(-residual, where=residual < 0).alias("missing_units"),
            count_if(residual < 0).alias("missing_intervals"),
        )
    )
