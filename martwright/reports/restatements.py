"""Point-in-time monthly results per channel, as of each month end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    months_between,
    sequence,
    transform,
)

from martwright.cleaning.rules import ORDER_ITEMS, ORDERS, PRODUCTS, CleaningRule
from martwright.functions.dates import month_start, utc_date, year_month
from martwright.models.facts import build_sales_lines, with_key_and_amounts
from martwright.models.marts import PROFIT_AND_LOSS_MEASURES
from martwright.models.star import Star
from martwright.operators.dedup import deduplicate_by_key
from martwright.operators.frames import aggregate_as_scalar, union_by_name
from martwright.storage.scratch import materialize


def replay_month_end_reports(star: Star) -> DataFrame:
    """Return results by sales month and channel, as of each ``report_month`` that has an extract.

    To avoid a rebuild per month, each line is joined once to its order and product versions and counts for the months
    in which both were valid. Lines are aggregated by validity interval before being exploded into report months.
    """
    order_totals_df = materialize(
        _build_sales_history(star)
        .groupBy(
            "order_id",
            "order_until",
            year_month("order_date").alias("year_month"),
            "channel",
            "since",
            "until",
        )
        .agg(
            *(
                F.sum(column).alias(measure)
                for measure, column in PROFIT_AND_LOSS_MEASURES.items()
            )
        )
    )
    group_cols = ["year_month", "channel"]
    # Products are never deleted, so an order version counts from its first sales line until it is superseded.
    orders_df = order_totals_df.groupBy(
        "order_id", col("order_until").alias("until"), *group_cols
    ).agg(F.min("since").alias("since"))
    sum_exprs = [
        F.sum(measure).alias(measure)
        for measure in ("orders", *PROFIT_AND_LOSS_MEASURES)
    ]
    intervals_df = (
        union_by_name([order_totals_df, orders_df.withColumn("orders", lit(1))])
        .groupBy(*group_cols, "since", "until")
        .agg(*sum_exprs)
    )

    extracts_df = union_by_name(
        star.raw(rule.entity).select(_get_extraction_month())
        for rule in (ORDER_ITEMS, ORDERS, PRODUCTS)
    )
    months_df = materialize(extracts_df.distinct())
    last_month = coalesce(
        add_months("until", -1), aggregate_as_scalar(months_df, F.max("month"))
    )
    exploded_df = intervals_df.withColumn("last", last_month).withColumn(
        "month", explode(_generate_month_range("since", "last"))
    )
    return (
        exploded_df.join(months_df, "month")
        .groupBy(year_month("month").alias("report_month"), *group_cols)
        .agg(*sum_exprs)
    )


def _get_extraction_month() -> Column:
    return month_start(utc_date("_extracted_at")).alias("month")


def _generate_month_range(start_col: str, end_col: str) -> Column:
    offsets = sequence(lit(0), months_between(end_col, start_col).cast("int"))
    return transform(offsets, lambda offset: add_months(start_col, offset))


def _get_monthly_versions(star: Star, rule: CleaningRule, prefix: str) -> DataFrame:
    """Deduplicate by key and extraction month. Each version is valid from its month until the next version's."""
    valid_df = rule.valid(star.raw(rule.entity)).withColumn(
        "month", _get_extraction_month()
    )
    return deduplicate_by_key(valid_df, [*rule.key, "month"], rule.precedence).select(
        *rule.key,
        *rule.attributes,
        col("month").alias(f"{prefix}_since"),
        lead("month")
        .over(Window.partitionBy(*rule.key).orderBy("month"))
        .alias(f"{prefix}_until"),
    )


def _build_sales_history(star: Star) -> DataFrame:
    """Build every version of each fact row, valid from month ``since`` to ``until`` (exclusive, null if current)."""
    lines_df = ORDER_ITEMS.clean(
        star.raw("order_items"), first_seen=F.min("_extracted_at")
    )
    orders_df = _get_monthly_versions(star, ORDERS, "order").withColumn(
        "order_date", utc_date("order_ts")
    )
    validity_cols = {
        "since": greatest(
            month_start(utc_date("first_seen")), "order_since", "product_since"
        ),
        "until": least("order_until", "product_until"),
    }
    sales_df = build_sales_lines(
        lines_df,
        orders_df,
        _get_monthly_versions(star, PRODUCTS, "product"),
        star["dim_channel"],
    ).withColumns(validity_cols)
    return with_key_and_amounts(
        sales_df.filter("until IS NULL OR since < until"),
        "since",
        "until",
        "order_until",
    )
