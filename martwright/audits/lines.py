"""Audits of order lines that are dropped, delayed or repaired between the raw layer and the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    datediff,
    explode,
    greatest,
    lit,
    regexp_replace,
    upper,
    when,
)

from martwright.business import CHANNELS, ON_TIME_LAG_DAYS
from martwright.cleaning.rules import ORDER_ITEMS, ORDERS
from martwright.functions.amounts import zero_if_null, total
from martwright.functions.dates import utc_date
from martwright.functions.parsing import repair_price
from martwright.models.facts import build_sales_lines
from martwright.models.star import Star
from martwright.operators.frames import create_small_df
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import materialize

_MISSING_REFERENCE_FLAGS = ("no_order", "no_product", "no_channel")
LINE_OUTCOMES = ("invalid", "duplicate", *_MISSING_REFERENCE_FLAGS, "in_fact")


def _flag_missing_references(lines: DataFrame, star: Star) -> DataFrame:
    """Add a flag for each missing reference (order, product or channel) that excludes a line from the fact table."""
    is_known_channel = coalesce(col("channel").isin(*CHANNELS), lit(False))
    orders = (
        star["orders"]
        .select("order_id", is_known_channel.alias("chargeable"))
        .hint("merge")
    )
    products = star["products"].select("sku", lit(True).alias("listed"))
    return lookup_join(
        lookup_join(lines, orders, "order_id", "left"), products, "sku", "left"
    ).select(
        *lines.columns,
        col("chargeable").isNull().alias("no_order"),
        col("listed").isNull().alias("no_product"),
        col("chargeable").eqNullSafe(False).alias("no_channel"),
    )


def orphan_order_lines(star: Star) -> DataFrame:
    """Return clean order lines excluded from the fact table, with flags for their missing references."""
    lines = _flag_missing_references(
        star["order_items"].select(*ORDER_ITEMS.key, "line_gross"), star
    )
    return lines.filter(" OR ".join(_MISSING_REFERENCE_FLAGS))


def revenue_reconciliation(star: Star) -> DataFrame:
    """Sum rows, units and revenue by raw line outcome: loaded to the fact table, or the first step that dropped it."""
    typed_lines = ORDER_ITEMS.typed(star.raw("order_items"))
    key_counts = typed_lines.groupBy(*ORDER_ITEMS.key).count()
    is_valid = ORDER_ITEMS.is_valid()
    row_count = col("count")
    outcome = coalesce(
        *(when(col(flag), flag) for flag in _MISSING_REFERENCE_FLAGS), lit("in_fact")
    )
    # Split each key's row count by outcome: one row per valid key is retained and the rest count as duplicates.
    outcome_counts = when(
        is_valid, create_map(outcome, lit(1), lit("duplicate"), row_count - 1)
    ).otherwise(create_map(lit("invalid"), row_count))
    units = col("rows") * col("quantity")
    outcome_totals = (
        _flag_missing_references(key_counts, star)
        .select("quantity", "unit_price", explode(outcome_counts).alias("fate", "rows"))
        .groupBy("fate")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(units).alias("units"),
            F.sum(units * col("unit_price")).alias("revenue"),
        )
    )
    has_amounts = col("fate") != "invalid"
    return (
        create_small_df(star.spark, [(name,) for name in LINE_OUTCOMES], "fate string")
        .join(outcome_totals, "fate", "left")
        .select(
            "fate",
            zero_if_null("rows").alias("row_count"),
            when(has_amounts, zero_if_null("units")).alias("units"),
            when(has_amounts, zero_if_null("revenue")).alias("gross_revenue"),
        )
    )


def late_revenue_by_day(star: Star) -> DataFrame:
    """Report late-arriving sales (those that missed the next day's run) by order date and channel.

    A line counts as arrived once both it and its order header have been extracted.
    """
    first_seen = F.min("_extracted_at")
    lines = ORDER_ITEMS.clean(star.raw("order_items"), line_seen=first_seen)
    orders = ORDERS.clean(star.raw("orders"), order_seen=first_seen).select(
        "order_id", "channel", utc_date("order_ts").alias("order_date"), "order_seen"
    )
    sales_lines = build_sales_lines(
        lines, orders, star["dim_product"], star["dim_channel"]
    )
    arrivals = sales_lines.withColumn("arrived_at", greatest("line_seen", "order_seen"))
    lag_days = datediff(utc_date("arrived_at"), "order_date")
    is_late = lag_days > ON_TIME_LAG_DAYS
    return arrivals.groupBy("order_date", "channel").agg(
        count("*").alias("lines"),
        F.sum("line_gross").alias("gross_revenue"),
        count_if(is_late).alias("late_lines"),
        total("line_gross", where=is_late).alias("late_revenue"),
        F.max(lag_days).alias("max_lag_days"),
    )


def _normalise_sku(sku: str) -> Column:
    return upper(regexp_replace(sku, "[^A-Za-z0-9]", "")).alias("plain_form")


def orphan_sku_matches(star: Star) -> DataFrame:
    """Return each unknown SKU with its revenue and unique catalog match, if any, ignoring case and punctuation."""
    products = star["products"]
    # Materialize, or Spark pushes the anti join below the cleaning step and skews a hot SKU's lines into one task.
    sales_by_sku = materialize(
        star["order_items"]
        .groupBy("sku")
        .agg(count("*").alias("lines"), F.sum("line_gross").alias("gross_revenue"))
    )
    sku_lookup = (
        products.groupBy(_normalise_sku("sku"))
        .agg(count("*").alias("candidates"), F.min("sku").alias("product"))
        .filter(col("plain_form") != "")
    )
    unmatched_skus = sales_by_sku.join(products, "sku", "left_anti").select(
        "*", _normalise_sku("sku")
    )
    return lookup_join(unmatched_skus, sku_lookup, "plain_form", "left").select(
        *sales_by_sku.columns,
        zero_if_null("candidates").alias("candidates"),
        when(col("candidates") == 1, col("product")).alias("suggested_sku"),
    )


def price_repair_audit(star: Star) -> DataFrame:
    """Summarize raw prices by format and repair outcome, masking each sequence of digits as 9.

    ``sign_lost`` marks refunds such as '-5.00' or '(5.00)' that the repair turns into sales.
    """
    raw_price = col("unit_price")
    price = col("price")
    outcome = (
        when(zero_if_null(price) == 0, "rejected")
        .when(raw_price.rlike("[-(]"), "sign_lost")
        .when(raw_price.rlike("[^0-9.]"), "repaired")
        .otherwise("plain")
    )
    price_counts = (
        star.raw("order_items")
        .groupBy("unit_price")
        .count()
        .withColumn("price", repair_price(raw_price))
    )
    return price_counts.groupBy(
        regexp_replace(raw_price, "[0-9]+", "9").alias("shape"),
        outcome.alias("outcome"),
    ).agg(
        F.sum("count").alias("row_count"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
