"""The product, channel and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofweek,
    explode,
    month,
    sequence,
    year,
)

from martwright.business import CHANNEL_FEE_RATES, WHOLESALE_CHANNEL
from martwright.entities import SOURCE_COLUMNS
from martwright.functions.amounts import zero_if_null
from martwright.functions.dates import year_month
from martwright.operators.frames import create_small_df


def dim_product(products: DataFrame) -> DataFrame:
    """Return one row per product, with its list price, cost and gross margin."""
    return products.select(*SOURCE_COLUMNS["products"], "gross_margin")


def dim_channel(spark: SparkSession) -> DataFrame:
    """Return one row per marketplace, with its fee rate and channel type (retail or wholesale)."""
    rows = [
        (channel, rate, "wholesale" if channel == WHOLESALE_CHANNEL else "retail")
        for channel, rate in CHANNEL_FEE_RATES.items()
    ]
    return create_small_df(
        spark, rows, "channel string, fee_rate decimal(4,3), channel_type string"
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Return one row per day from the first order date to the last, including days without orders."""
    date_range = orders.agg(
        sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    return date_range.select(explode("days").alias("date_day")).select(
        "date_day",
        year("date_day").cast("long").alias("year"),
        month("date_day").cast("long").alias("month"),
        dayofmonth("date_day").cast("long").alias("day"),
        (dayofweek("date_day") - 1).cast("long").alias("day_of_week"),
        year_month("date_day").alias("year_month"),
    )


def get_channel_usage(channels: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the order count for every channel in either input. ``known`` flags channels present in the dimension."""
    order_counts = orders.groupBy("channel").count()
    return channels.join(order_counts, "channel", "full").select(
        "channel",
        "fee_rate",
        "channel_type",
        col("fee_rate").isNotNull().alias("known"),
        zero_if_null("count").alias("orders"),
    )
