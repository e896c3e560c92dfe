"""The order line and daily inventory snapshot fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from martwright.functions.keys import order_line_key
from martwright.operators.joins import lookup_join


def build_sales_lines(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    channels: DataFrame,
    sorted_ids: bool = False,
    orders_last: bool = False,
) -> DataFrame:
    """Join order lines to their order, product and channel, dropping lines that do not match all three.

    Channels are a fixed list and are broadcast. Lines and orders grow together, so neither is ever broadcast, however
    small its compressed files look. ``lookup_join`` splits skewed keys (bestsellers or huge orders) across tasks.

    ``sorted_ids`` helps when the plan retains order ids, because sorted ids compress better after the join.
    ``orders_last`` joins orders last, so the output is clustered by order rather than by product.
    """
    orders_with_fees = orders.join(broadcast(channels), "channel").hint("merge")
    if orders_last:
        return lookup_join(
            lookup_join(lines, products, "sku"),
            orders_with_fees,
            "order_id",
            in_key_order=sorted_ids,
        )
    return lookup_join(
        lookup_join(lines, orders_with_fees, "order_id", in_key_order=sorted_ids),
        products,
        "sku",
    )


def fct_orders(
    lines: DataFrame, orders: DataFrame, products: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return one row per sales line, with its revenue, marketplace fee, cost and net margin."""
    return with_key_and_amounts(build_sales_lines(lines, orders, products, channels))


def with_key_and_amounts(sold: DataFrame, *carried: str) -> DataFrame:
    """Derive the fact table columns from ``build_sales_lines`` output, passing through the ``carried`` columns.

    The derived columns triple the row size, so they are added after any shuffle. The margin is computed from the
    unrounded fee, so the sum of fee, cost and margin may differ from revenue by a cent.
    """
    gross = col("quantity") * col("unit_price")
    unrounded_fee = gross * col("fee_rate")
    cost = col("quantity") * col("unit_cost")
    return sold.select(
        order_line_key().alias("order_line_key"),
        "order_id",
        "order_date",
        "order_ts",
        "channel",
        "customer_state",
        "sku",
        "category",
        "quantity",
        "unit_price",
        "discount_pct",
        gross.alias("line_gross"),
        F.round(unrounded_fee, 2).alias("channel_fee"),
        cost.alias("line_cost"),
        F.round(gross - unrounded_fee - cost, 2).alias("line_net_margin"),
        *carried,
    )


def below_reorder_point() -> Column:
    """Return whether stock is at or below its reorder point, or false if either value is null."""
    return coalesce(col("on_hand_units") <= col("reorder_point"), lit(False))


def fct_inventory_snapshot(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Return daily closing stock for known products. Each has at most one row per day, which limits join skew."""
    return snapshots.join(products, "sku").select(
        "snapshot_date",
        "sku",
        "category",
        "on_hand_units",
        "reorder_point",
        below_reorder_point().alias("below_reorder_point"),
    )
