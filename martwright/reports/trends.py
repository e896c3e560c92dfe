"""Sales trend reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    month,
    sequence,
    sort_array,
    transform,
    when,
)

from martwright.business import CHANNELS, LONG_WINDOW_DAYS, SHORT_WINDOW_DAYS
from martwright.functions.amounts import zero_if_null, ratio, rounded_ratio, total
from martwright.functions.dates import month_start, year_month
from martwright.models.dimensions import dim_date
from martwright.models.star import Star
from martwright.operators.frames import aggregate_as_scalar
from martwright.storage.scratch import materialize


def build_channel_calendar(
    calendar_df: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Build a date spine per channel, so a window partitioned by channel has exactly one row per day."""
    return calendar_df.select("date_day", explode(lit(list(channels))).alias("channel"))


def daily_channel_sales(star: Star) -> DataFrame:
    """Return sales per channel and calendar day, with trailing 7-day and 28-day revenue."""
    daily_df = (
        star["fct_orders"]
        .groupBy(col("order_date").alias("date_day"), "channel")
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum("line_gross").alias("gross_revenue"),
            F.sum("line_net_margin").alias("net_margin"),
        )
    )
    channel_window = Window.partitionBy("channel").orderBy("date_day")
    trailing_revenue_cols = {
        f"revenue_{days}d": F.sum("gross_revenue").over(
            channel_window.rowsBetween(1 - days, 0)
        )
        for days in (SHORT_WINDOW_DAYS, LONG_WINDOW_DAYS)
    }
    return (
        build_channel_calendar(star["dim_date"])
        .join(daily_df, ["date_day", "channel"], "left")
        .withColumns({name: zero_if_null(name) for name in daily_df.columns[2:]})
        .withColumns(trailing_revenue_cols)
    )


def category_seasonality(star: Star) -> DataFrame:
    """Return units per day by category and month of year, with a seasonal index against the category average."""
    month_lengths_df = (
        star["dim_date"].groupBy("month").agg(count("*").alias("calendar_days"))
    )
    monthly_units_df = (
        star["fct_orders"]
        .groupBy("category", month("order_date").alias("sold_in"))
        .agg(F.sum("quantity").alias("units"))
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .groupBy("category", "month")
        .agg(total("units", where=col("sold_in") == col("month")).alias("units"))
    )
    category_window = Window.partitionBy("category")
    daily_rate = ratio("units", "calendar_days")
    average_rate = ratio(
        F.sum("units").over(category_window),
        F.sum("calendar_days").over(category_window),
    )
    return monthly_units_df.join(month_lengths_df, "month").select(
        "category",
        col("month").alias("month_of_year"),
        "calendar_days",
        "units",
        daily_rate.alias("units_per_day"),
        ratio(daily_rate, average_rate).alias("seasonal_index"),
    )


def revenue_bridge(star: Star) -> DataFrame:
    """Decompose each channel's month-over-month revenue change into four components.

    Months in which revenue drops to zero are included, so a channel's changes sum to its latest month's revenue.

    Products sold in only one of the two months count as ``gained`` or ``lost``. For the rest, ``volume_effect`` is
    the change in units at the previous month's average price, and ``price_effect`` is the remainder. The four
    components reconcile to the cent.
    """
    monthly_df = materialize(
        star["fct_orders"]
        .groupBy("channel", "sku", month_start("order_date").alias("month"))
        .agg(F.sum("quantity").alias("units"), F.sum("line_gross").alias("revenue"))
    )
    is_prev_month = col("months_ago") == 1
    comparison_df = (
        monthly_df.withColumn("months_ago", explode(lit([0, 1])))
        .groupBy("channel", "sku", add_months("month", "months_ago").alias("month"))
        .agg(
            total("units", where=is_prev_month).alias("units_before"),
            total("revenue", where=is_prev_month).alias("revenue_before"),
            total("units", where=~is_prev_month).alias("units"),
            total("revenue", where=~is_prev_month).alias("revenue"),
        )
    )
    revenue = col("revenue")
    prev_revenue = col("revenue_before")
    volume_effect = rounded_ratio(
        (col("units") - col("units_before")) * prev_revenue, "units_before", 2
    ).cast("decimal(32,2)")
    sold_in_both_months = (revenue > 0) & (prev_revenue > 0)
    return (
        comparison_df.filter(
            col("month") <= aggregate_as_scalar(monthly_df, F.max("month"))
        )
        .groupBy(year_month("month").alias("year_month"), "channel")
        .agg(
            F.sum(prev_revenue).alias("previous_revenue"),
            total(volume_effect, where=sold_in_both_months).alias("volume_effect"),
            total(
                revenue - prev_revenue - volume_effect, where=sold_in_both_months
            ).alias("price_effect"),
            total(revenue, where=~sold_in_both_months).alias("gained"),
            total(-prev_revenue, where=~sold_in_both_months).alias("lost"),
            F.sum(revenue).alias("gross_revenue"),
        )
    )


def order_volume_anomalies(
    star: Star, baseline_days: int = 28, threshold: float = 5.0
) -> DataFrame:
    """Return the days on which a channel's order count is an outlier against the median of the preceding days.

    Scores use the median absolute deviation (MAD), which is robust to earlier spikes.
    """
    daily_counts_df = materialize(
        star["stg_orders"].groupBy("order_date", "channel").count()
    )
    baseline_window = (
        Window.partitionBy("channel")
        .orderBy("date_day")
        .rowsBetween(-baseline_days, -1)
    )
    score = col("score")
    return (
        build_channel_calendar(dim_date(daily_counts_df))
        .join(
            daily_counts_df.withColumnRenamed("order_date", "date_day"),
            ["date_day", "channel"],
            "left",
        )
        .withColumn("orders", zero_if_null("count"))
        .withColumn("history", collect_list("orders").over(baseline_window))
        .filter(F.size("history") == baseline_days)
        .withColumn("baseline", _median(col("history"), baseline_days))
        .withColumn(
            "deviation",
            _median(
                transform("history", lambda n: F.abs(n - col("baseline"))),
                baseline_days,
            ),
        )
        .withColumn(
            "score", (col("orders") - col("baseline")) / greatest("deviation", lit(1.0))
        )
        .filter(F.abs(score) > threshold)
        .withColumn("direction", when(score > 0, "spike").otherwise("drop"))
        .drop("count", "history")
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = sort_array(values)
    return (get(sorted_values, (size - 1) // 2) + get(sorted_values, size // 2)) / 2
