"""Product assortment reports: top sellers, ABC classification, sales by state and price outliers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    desc,
    grouping,
    lit,
    nullif,
    struct,
    when,
)

from martwright.cleaning.rules import ORDER_ITEMS
from martwright.functions.amounts import zero_if_null, ratio
from martwright.functions.dates import month_start, year_month
from martwright.functions.keys import order_line_key
from martwright.models.star import Star
from martwright.operators.frames import aggregate_as_scalar
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import exact_median, with_running_total
from martwright.storage.scratch import materialize


def top_skus_by_channel(star: Star, places: int = 10) -> DataFrame:
    """Return the top SKUs by units per channel and month, with unit share and uncapped previous-month rank."""
    monthly_sales_df = (
        star["fct_orders"]
        .groupBy(month_start("order_date").alias("month"), "channel", "sku")
        .agg(
            F.sum("quantity").alias("units"), F.sum("line_gross").alias("gross_revenue")
        )
    )
    order_by = [desc("units"), desc("gross_revenue"), "sku"]
    ranked_df = with_running_total(
        monthly_sales_df, ["month", "channel"], order_by, "units"
    )
    rank = col("position").cast("int")
    previous_ranks_df = ranked_df.select(
        add_months("month", 1).alias("month"),
        "channel",
        "sku",
        rank.alias("previous_rank"),
    )
    return (
        ranked_df.filter(rank <= places)
        .join(previous_ranks_df, ["month", "channel", "sku"], "left")
        .select(
            year_month("month").alias("year_month"),
            "channel",
            rank.alias("sales_rank"),
            "sku",
            "units",
            "gross_revenue",
            ratio("units", "group_total").alias("unit_share"),
            "previous_rank",
        )
    )


def sku_abc_classes(
    star: Star, a_share: Decimal = Decimal("0.80"), b_share: Decimal = Decimal("0.95")
) -> DataFrame:
    """Rank all products by revenue and classify by cumulative share: A up to ``a_share``, B up to ``b_share``, then C.

    A product that crosses a threshold stays in the higher class.
    """
    sku_revenue_df = (
        star["fct_orders"].groupBy("sku").agg(F.sum("line_gross").alias("revenue"))
    )
    products_df = (
        star["dim_product"]
        .join(sku_revenue_df, "sku", "left")
        .select("sku", zero_if_null("revenue").alias("revenue"))
    )
    preceding_revenue = col("running_total") - col("revenue")
    total_revenue = col("group_total")
    abc_class = (
        when(preceding_revenue < total_revenue * lit(a_share), "A")
        .when(preceding_revenue < total_revenue * lit(b_share), "B")
        .otherwise("C")
    )
    return with_running_total(
        products_df, [], [desc("revenue"), "sku"], "revenue"
    ).select(
        "sku",
        "revenue",
        col("position").alias("revenue_rank"),
        ratio("running_total", total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def state_sales(star: Star) -> DataFrame:
    """Return sales, order value, revenue share and top category per destination state. Missing states share one row."""
    lines_df = star["fct_orders"].withColumn(
        "customer_state", nullif("customer_state", lit(""))
    )
    # Compute state subtotals and per-category totals in one pass; both kinds of row may have a null category.
    grouping_sets = [["customer_state", "category"], ["customer_state"]]
    subtotals_df = lines_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        (grouping("category") == 1).alias("is_total"),
        count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("line_gross").alias("gross_revenue"),
    )
    measures = ("orders", "units", "gross_revenue")
    category_sort_key = when(
        col("category").isNotNull(), struct(-col("gross_revenue"), "category")
    )
    states_df = materialize(
        subtotals_df.groupBy("customer_state").agg(
            *(F.max(when(col("is_total"), col(name))).alias(name) for name in measures),
            F.min(category_sort_key)["category"].alias("top_category"),
        )
    )
    return states_df.select(
        "customer_state",
        *measures,
        ratio("gross_revenue", "orders").alias("avg_order_value"),
        ratio(
            "gross_revenue", aggregate_as_scalar(states_df, F.sum("gross_revenue"))
        ).alias("revenue_share"),
        "top_category",
    )


def price_outlier_lines(star: Star, factor: int = 3, min_lines: int = 5) -> DataFrame:
    """Return order lines priced more than ``factor`` times above or below the median for their SKU and channel."""
    group_cols = ["sku", "channel"]
    lines_df = star.reusable("fct_orders", *ORDER_ITEMS.key, "channel")
    medians_df = exact_median(lines_df, group_cols, "unit_price").filter(
        col("values") >= min_lines
    )
    price = col("unit_price")
    median = col("median")
    return (
        lookup_join(lines_df, medians_df, group_cols)
        .filter((price > median * factor) | (price * factor < median))
        .select(
            order_line_key().alias("order_line_key"),
            "order_id",
            *group_cols,
            "unit_price",
            median.alias("median_price"),
            ratio(price, median).alias("price_ratio"),
        )
    )
