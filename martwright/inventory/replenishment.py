"""Replenishment planning: reorder points, order quantities and safety stock."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    ceil,
    col,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
)

from martwright.business import REORDER_NOW, RISK_CLASSES
from martwright.functions.amounts import zero_if_null, ratio, total
from martwright.inventory.timeline import daily_units
from martwright.models.marts import get_last_sale_date, get_latest_stock, stockout_risk
from martwright.models.star import Star
from martwright.operators.frames import aggregate_as_scalar
from martwright.operators.ranking import with_running_total
from martwright.storage.scratch import materialize

# Policy minimums in units, and the order-up-to level as a multiple of the reorder point.
MIN_REORDER_POINT = 5
MIN_ORDER_UP_TO = 20
ORDER_UP_TO_FACTOR = 3


def _with_reorder_policy(star: Star) -> DataFrame:
    sku_sales_df = materialize(
        star["fct_orders"]
        .groupBy("sku")
        .agg(
            F.sum("quantity").alias("units"),
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
        )
    )
    horizon_days = aggregate_as_scalar(
        sku_sales_df, zero_if_null(datediff(F.max("last_day"), F.min("first_day"))) + 1
    )
    lead_time_demand = call_function(
        "div", col("units") * star.lead_time_days, col("horizon_days")
    )
    return (
        star["dim_product"]
        .join(sku_sales_df, "sku", "left")
        .withColumns({"units": zero_if_null("units"), "horizon_days": horizon_days})
        .withColumn("avg_daily_units", ratio("units", "horizon_days"))
        .withColumn("reorder_point", greatest(lead_time_demand, lit(MIN_REORDER_POINT)))
        .withColumn(
            "order_up_to",
            greatest(col("reorder_point") * ORDER_UP_TO_FACTOR, lit(MIN_ORDER_UP_TO)),
        )
    )


def replenishment_policy(star: Star) -> DataFrame:
    """Compute each product's reorder point and order-up-to level from its average lead-time demand."""
    return _with_reorder_policy(star).select(
        "sku",
        "units",
        "horizon_days",
        "avg_daily_units",
        "reorder_point",
        "order_up_to",
    )


def _get_products_to_reorder(star: Star) -> DataFrame:
    stock_df = get_latest_stock(star["fct_inventory_snapshot"]).drop("reorder_point")
    return (
        _with_reorder_policy(star)
        .join(stock_df, "sku")
        .filter(col("on_hand_units") <= col("reorder_point"))
        .withColumn("order_units", col("order_up_to") - col("on_hand_units"))
        .withColumn("order_cost", col("order_units") * col("unit_cost"))
    )


def reorder_suggestions(star: Star) -> DataFrame:
    """Return order quantities and costs for products whose latest stock is at or below the policy's reorder point."""
    return _get_products_to_reorder(star).select(
        "sku",
        "snapshot_date",
        "on_hand_units",
        "reorder_point",
        "order_up_to",
        "order_units",
        "order_cost",
    )


def purchase_priorities(star: Star) -> DataFrame:
    """Rank reorder suggestions by earliest expected stockout, with a cumulative cost for applying a budget cutoff.

    ``days_left`` is on-hand stock divided by average daily sales. Products with no sales rank last, and null costs
    count as zero in the cumulative cost.
    """
    purchases_df = _get_products_to_reorder(star).select(
        "sku",
        ratio(greatest("on_hand_units", lit(0)), "avg_daily_units").alias("days_left"),
        "units",
        "order_units",
        "order_cost",
        zero_if_null("order_cost").alias("known_cost"),
    )
    priority_order = [asc_nulls_last("days_left"), desc("units"), "sku"]
    return with_running_total(purchases_df, [], priority_order, "known_cost").select(
        col("position").alias("priority"),
        "sku",
        "days_left",
        "order_units",
        "order_cost",
        col("running_total").alias("running_cost"),
    )


def safety_stock(
    star: Star, service_level: float = 0.95, history_days: int = 91
) -> DataFrame:
    """Compute the reorder point that covers each product's lead-time demand with probability ``service_level``.

    The base policy covers only average demand, which is exceeded in about half of all lead times. This adds safety
    stock using a normal approximation of daily sales over the last ``history_days``, including zero-sales days.
    ``days_on_sale`` excludes days before a product's first sale or stock count, and days before the shop's first sale.
    """
    if not 0.5 <= service_level < 1:
        raise ValueError(f"the service level must lie in [0.5, 1), not {service_level}")
    sales_df = star.daily_sales("quantity")
    is_recent = col("age_days") < history_days
    demand_stats_df = (
        daily_units(sales_df)
        .withColumn("age_days", datediff(get_last_sale_date(sales_df), "order_date"))
        .groupBy("sku")
        .agg(
            F.min("order_date").alias("first_sale"),
            total("units", where=is_recent).alias("sum"),
            total(F.pow("units", 2), where=is_recent).alias("squares"),
        )
    )
    stock_df = (
        star["fct_inventory_snapshot"]
        .groupBy("sku")
        .agg(
            F.min("snapshot_date").alias("first_count"),
            max_by("reorder_point", "snapshot_date").alias("warehouse_reorder_point"),
        )
    )
    launch_date = greatest(
        least("first_sale", "first_count"),
        aggregate_as_scalar(sales_df, F.min("order_date")),
    )
    days_on_sale = least(
        greatest(datediff(get_last_sale_date(sales_df), launch_date) + 1, lit(1)),
        lit(history_days),
    )
    units = zero_if_null("sum")
    days = col("days_on_sale")
    daily_stddev = (
        sqrt(greatest(days * zero_if_null("squares") - F.pow(units, 2), lit(0))) / days
    )
    safety_units = ceil(
        NormalDist().inv_cdf(service_level) * daily_stddev * star.lead_time_days**0.5
    )
    return (
        star["dim_product"]
        .join(demand_stats_df, "sku", "left")
        .join(stock_df, "sku", "left")
        .withColumn("days_on_sale", days_on_sale)
        .select(
            "sku",
            days,
            (units / days).alias("avg_daily_units"),
            daily_stddev.alias("daily_deviation"),
            safety_units.alias("safety_units"),
            (ceil(units * star.lead_time_days / days) + safety_units).alias(
                "reorder_point"
            ),
            "warehouse_reorder_point",
        )
    )


def lead_time_sensitivity(
    star: Star, lead_times: Sequence[int] = (7, 14, 21, 28, 42)
) -> DataFrame:
    """Count products by category and risk class for each of the given lead times."""
    risk = col("stockout_risk")
    return (
        star["mart_sku_velocity"]
        .withColumn("lead_time_days", explode(lit(list(lead_times))))
        .withColumn("stockout_risk", stockout_risk(col("lead_time_days")))
        .groupBy("lead_time_days", "category")
        .agg(
            *(
                count_if(risk == risk_class).alias(risk_class)
                for risk_class in RISK_CLASSES
            ),
            total("units_28d", where=risk == REORDER_NOW).alias("units_28d_at_risk"),
        )
    )
