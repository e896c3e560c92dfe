"""Margin reports: profit and loss subtotals, discount bands, loss-making listings and historical costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    first,
    grouping,
    when,
)

from martwright.functions.amounts import ratio, total
from martwright.functions.dates import month_start, year_month
from martwright.models.history import build_product_versions
from martwright.models.marts import PROFIT_AND_LOSS_MEASURES
from martwright.models.star import Star
from martwright.operators.joins import as_of_join
from martwright.storage.scratch import materialize

# Maps each discount band to its inclusive upper bound.
DISCOUNT_BANDS = {"none": 0.0, "low": 0.10, "mid": 0.25, "high": 1.0}


def margin_subtotals(star: Star) -> DataFrame:
    """Return profit and loss by month, channel and category, with all subtotals and the grand total.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for channel and 1 for category. Each order
    has one month and one channel, so order counts are additive across both. The order lines are therefore aggregated
    only with and without category, and the other six levels are rolled up from that small result.
    """
    lines_df = star["fct_orders"].withColumn("month", month_start("order_date"))
    grouping_sets = [["month", "channel", "category"], ["month", "channel"]]
    base_totals_df = lines_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grouping("category").alias("all_categories"),
        count_distinct("order_id").alias("orders"),
        *(
            F.sum(column).alias(measure)
            for measure, column in PROFIT_AND_LOSS_MEASURES.items()
        ),
    )
    category_cols = ["all_categories", "category"]
    measures = ["orders", *PROFIT_AND_LOSS_MEASURES]
    rollup_sets = [
        [*category_cols, *dimensions]
        for dimensions in (["month", "channel"], ["month"], ["channel"], [])
    ]
    total_level = (
        4 * grouping("month") + 2 * grouping("channel") + col("all_categories")
    )
    return (
        base_totals_df.groupingSets(rollup_sets, *rollup_sets[0])
        .agg(
            total_level.cast("int").alias("total_level"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
        .select(
            "total_level",
            year_month("month").alias("year_month"),
            "channel",
            "category",
            *measures,
        )
    )


def _get_discount_band(discount: Column) -> Column:
    band = when(discount < 0, "invalid")
    for name, upper_bound in DISCOUNT_BANDS.items():
        band = band.when(discount <= upper_bound, name)
    return band.otherwise("invalid")


def discount_band_margin(star: Star) -> DataFrame:
    """Return price realization (revenue as a share of list value) and net margin per channel and discount band."""
    sku_totals_df = (
        star["fct_orders"]
        .groupBy(
            "sku", "channel", _get_discount_band(col("discount_pct")).alias("band")
        )
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("line_gross").alias("gross_revenue"),
            F.sum("line_net_margin").alias("net_margin"),
            count_if(col("line_net_margin") < 0).alias("loss_lines"),
        )
    )
    list_value = F.sum(col("units") * col("msrp"))
    return (
        sku_totals_df.join(star["dim_product"], "sku")
        .groupBy("channel", "band")
        .agg(
            *(F.sum(name).alias(name) for name in ("lines", "units", "gross_revenue")),
            list_value.alias("list_value"),
            ratio(F.sum("gross_revenue"), list_value).alias("price_realization"),
            *(F.sum(name).alias(name) for name in ("net_margin", "loss_lines")),
        )
    )


def loss_making_listings(star: Star) -> DataFrame:
    """Return SKU and channel pairs with a negative margin, their break-even price and the SKU's best channel."""
    margin = col("net_margin")
    margin_window = Window.partitionBy("sku").orderBy(margin.desc(), "channel")
    losses_df = (
        star["fct_orders"]
        .groupBy("sku", "channel")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("line_gross").alias("revenue"),
            F.sum("line_net_margin").alias("net_margin"),
        )
        .withColumn(
            "best_channel", first(when(margin > 0, col("channel"))).over(margin_window)
        )
        .filter(margin < 0)
    )
    return (
        losses_df.join(star["dim_product"], "sku")
        .join(broadcast(star["dim_channel"]), "channel")
        .select(
            "sku",
            "channel",
            "units",
            "net_margin",
            ratio("revenue", "units").alias("avg_price"),
            ratio("unit_cost", 1 - col("fee_rate")).alias("break_even_price"),
            "best_channel",
        )
    )


def margin_at_historical_cost(star: Star) -> DataFrame:
    """Return COGS and margin per month and category, at both the current unit cost and the cost as of order time."""
    cost_history_df = materialize(
        build_product_versions(star.raw("products")).select(
            "sku", "valid_from", "unit_cost"
        )
    )
    lines_df = as_of_join(
        star["fct_orders"],
        cost_history_df,
        on="sku",
        at="order_ts",
        starts="valid_from",
    )
    historical_cost = col("quantity") * col("unit_cost")
    has_costs = col("line_cost").isNotNull() & col("unit_cost").isNotNull()
    totals_df = lines_df.groupBy(
        month_start("order_date").alias("year_month"), "category"
    ).agg(
        count("*").alias("lines"),
        count_if(has_costs).alias("costed_lines"),
        total("line_cost", where=has_costs).alias("current_cogs"),
        total(historical_cost, where=has_costs).alias("historical_cogs"),
        total("line_net_margin", where=has_costs).alias("current_margin"),
    )
    historical_margin = (
        col("current_margin") + col("current_cogs") - col("historical_cogs")
    )
    return totals_df.withColumns(
        {"year_month": year_month("year_month"), "historical_margin": historical_margin}
    )
