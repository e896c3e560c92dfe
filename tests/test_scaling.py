"""Test physical plans: skewed partitions are split, large tables are not broadcast, and scans are pruned."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest

from martwright.cleaning.rules import ORDER_ITEMS
from martwright.models.star import Star
from martwright.reports.assortment import sku_abc_classes
from martwright.reports.margins import discount_band_margin
from martwright.session import overridden

# Lower the thresholds so that a few megabytes are planned the way terabytes would be under the defaults.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df):
    """Return the row count of each shuffle stage. The DataFrame must already have been collected."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage .*rowCount=([^)]+)\)", plan.getvalue()
        )
    ]


@pytest.fixture
def lopsided_star(spark):
    """Build a skewed star schema where one order has a third of all lines and one product has another third."""
    lineage_cols = ("timestamp'2026-01-02' AS _extracted_at", "'csv' AS _source")
    attribute_cols = (
        f"'x' AS {name}"
        for name in ("category", "product_line", "title", "color", "size")
    )
    raw_tables = {
        "products": spark.range(5000).selectExpr(
            "string(id) AS sku",
            *attribute_cols,
            "'9' AS msrp",
            "'4' AS unit_cost",
            *lineage_cols,
        ),
        "orders": spark.range(30000).selectExpr(
            "string(id) AS order_id",
            "'2026-01-01' AS order_ts",
            "'etsy' AS channel",
            "'CA' AS customer_state",
            "'US' AS ship_country",
            *lineage_cols,
        ),
        "order_items": spark.range(90000).selectExpr(
            "string(if(id % 3 = 0, 0, id div 3)) AS order_id",
            "string(if(id % 3 = 1, 0, id % 5000)) AS sku",
            "'1' AS quantity",
            "string(id + 1) AS unit_price",
            "'0' AS discount_pct",
            *lineage_cols,
        ),
    }
    return Star(spark, raw_tables.get, categories=lambda: None)


def test_both_fact_joins_use_skew_optimization(spark, lopsided_star):
    with overridden(spark, LARGE_SCALE_SETTINGS):
        revenue_df = (
            lopsided_star["fct_orders"].groupBy("sku").sum("quantity", "line_gross")
        )
        plan = get_final_plan(revenue_df)
    assert len(re.findall(r"Join\(skew=true\)", plan)) == 2
    assert sum(row[1] for row in revenue_df.collect()) == 90000


def test_additional_product_join_preserves_skew_optimization(spark, lopsided_star):
    with overridden(spark, LARGE_SCALE_SETTINGS):
        assert (
            len(
                re.findall(
                    r"Join\(skew=true\)",
                    get_final_plan(discount_band_margin(lopsided_star)),
                )
            )
            == 2
        )


def test_lines_and_orders_are_never_broadcast(spark, small_dir):
    plan = get_final_plan(Star.over_extracts(spark, small_dir)["fct_orders"])
    assert re.search(r"SortMergeJoin \[[^]]*order_id", plan)
    assert not re.search(r"BroadcastHashJoin \[[^]]*order_id", plan)


def test_cleaning_parses_once_and_deduplicates_map_side_before_single_shuffle(
    spark, small_dir
):
    plan = get_final_plan(
        ORDER_ITEMS.clean(Star.over_extracts(spark, small_dir).raw("order_items"))
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")
    assert not any("RLIKE" in node for node in plan.splitlines() if "Filter" in node)


def test_daily_sales_are_preaggregated(lopsided_star):
    assert lopsided_star.daily_sales("quantity").count() == 5000


def generate_raw_extracts(spark, order_range, sku_range):
    """Generate raw extracts for the given order and SKU ranges. Each order has one line, with a SKU from 0 to 50."""
    lineage_cols = ("timestamp'2026-01-02' AS _extracted_at", "'csv' AS _source")
    attribute_cols = (
        f"'x' AS {name}"
        for name in ("category", "product_line", "title", "color", "size")
    )
    product_cols = (
        "string(id) AS sku",
        *attribute_cols,
        "'9' AS msrp",
        "'4' AS unit_cost",
    )
    order_cols = (
        "'2026-01-01' AS order_ts",
        "'etsy' AS channel",
        "'CA' AS customer_state",
        "'US' AS ship_country",
    )
    line_cols = (
        "string(if(id = 7, 50, id % 50)) AS sku",
        "'1' AS quantity",
        "'9.00' AS unit_price",
        "'0' AS discount_pct",
    )
    ids_df = spark.range(order_range.start, order_range.stop)
    order_id = "format_string('%09d-%s', id, md5(string(id))) AS order_id"
    return {
        "products": spark.range(sku_range.start, sku_range.stop).selectExpr(
            *product_cols, *lineage_cols
        ),
        "orders": ids_df.selectExpr(order_id, *order_cols, *lineage_cols),
        "order_items": ids_df.selectExpr(order_id, *line_cols, *lineage_cols),
    }
