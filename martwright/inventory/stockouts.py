"""Stockout analysis: episodes, lost sales and risk backtesting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    lead,
    lit,
    max_by,
    when,
)

from martwright.functions.amounts import ratio, total
from martwright.inventory.timeline import (
    STOCK_COUNT_COLUMNS,
    sku_date_window,
    counted,
    daily_units,
    last_snapshot_day,
    compute_daily_velocity,
)
from martwright.models.marts import get_last_sale_date
from martwright.models.star import Star


def with_stockout_outcome(stock_df: DataFrame, horizon_days: int) -> DataFrame:
    """Add ``ran_out`` (null if there is no stock count) and ``days_to_stockout`` over the next ``horizon_days``."""
    snapshot_date = col("snapshot_date")
    units = col("on_hand_units")
    lookahead_window = (
        Window.partitionBy("sku")
        .orderBy(snapshot_date.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def days_until(condition: Column) -> Column:
        return datediff(
            F.min(when(condition, snapshot_date)).over(lookahead_window), snapshot_date
        )

    has_stockout = coalesce(col("next_out") <= horizon_days, lit(False))
    return (
        stock_df.withColumns(
            {
                "next_out": days_until(units <= 0),
                "next_count": days_until(units.isNotNull()),
            }
        )
        .withColumn("ran_out", when(col("next_count") <= horizon_days, has_stockout))
        .withColumn("days_to_stockout", when(has_stockout, col("next_out")))
        .drop("next_out", "next_count")
    )


def stockout_episodes(star: Star) -> DataFrame:
    """Group consecutive out-of-stock snapshots into episodes, with restock details. Date gaps do not split episodes."""
    is_out_of_stock = col("on_hand_units") <= 0
    episodes_df = (
        counted(star["fct_inventory_snapshot"])
        .withColumns(
            {
                # Gaps and islands: the running count of in-stock snapshots is constant within an episode.
                "episode": count_if(~is_out_of_stock).over(sku_date_window()),
                "next_date": lead("snapshot_date").over(sku_date_window()),
                "next_units": lead("on_hand_units").over(sku_date_window()),
            }
        )
        .filter(is_out_of_stock)
        .groupBy("sku", "episode")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("last_out_date"),
            count("*").alias("snapshots"),
            max_by("next_date", "snapshot_date").alias("restocked_date"),
            max_by("next_units", "snapshot_date").alias("restocked_units"),
        )
    )
    end_date = coalesce("restocked_date", date_add("last_out_date", 1))
    return episodes_df.drop("episode").withColumn(
        "duration_days", datediff(end_date, "start_date")
    )


def stockout_lost_sales(star: Star) -> DataFrame:
    """Estimate each product's lost sales on stockout days: expected sales at its in-stock rate minus actual sales.

    Snapshots are end-of-day counts, so each one determines availability for the following day.
    """
    sales_df = star.daily_sales("quantity")
    is_in_stock = col("on_hand_units") > 0
    sku_stats_df = (
        counted(star["fct_inventory_snapshot"])
        .withColumn("order_date", date_add("snapshot_date", 1))
        .filter(col("order_date") <= get_last_sale_date(sales_df))
        .join(daily_units(sales_df), ["sku", "order_date"], "left")
        .groupBy("sku")
        .agg(
            count_if(is_in_stock).alias("stocked_days"),
            count_if(~is_in_stock).alias("out_days"),
            total("units", where=is_in_stock).alias("stocked_units"),
            total("units", where=~is_in_stock).alias("out_units"),
        )
        .filter(col("out_days") > 0)
    )
    scaled_shortfall = col("stocked_units") * col("out_days") - col("out_units") * col(
        "stocked_days"
    )
    lost_units = ratio(greatest(scaled_shortfall, lit(0)), "stocked_days")
    return sku_stats_df.join(star["dim_product"], "sku").select(
        *sku_stats_df.columns,
        lost_units.alias("lost_units"),
        (lost_units * col("msrp")).alias("lost_list_value"),
    )


def stockout_risk_backtest(star: Star) -> DataFrame:
    """Compute the lead-time stockout rate and average days to stockout of in-stock products, by risk class."""
    stock_df = star.reusable("fct_inventory_snapshot", *STOCK_COUNT_COLUMNS)
    velocity_df = compute_daily_velocity(
        stock_df, star["fct_orders"], star.lead_time_days
    )
    is_fully_observed = col("snapshot_date") <= date_sub(
        last_snapshot_day(stock_df), star.lead_time_days
    )
    case_count = count("*")
    stockout_count = count_if("ran_out")
    return (
        with_stockout_outcome(velocity_df, star.lead_time_days)
        .filter(
            (col("on_hand_units") > 0) & col("ran_out").isNotNull() & is_fully_observed
        )
        .groupBy("stockout_risk")
        .agg(
            case_count.alias("cases"),
            stockout_count.alias("stockouts"),
            ratio(stockout_count, case_count).alias("stockout_rate"),
            avg("days_to_stockout").alias("avg_days_to_stockout"),
        )
    )
