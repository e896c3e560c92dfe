"""Define the expectation suites and evaluate them against a star schema."""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, split
from pyspark.sql.types import NumericType

from martwright.business import CHANNELS, RISK_CLASSES
from martwright.cleaning.rules import ORDER_ITEMS
from martwright.entities import CATEGORIES
from martwright.models.star import Star
from martwright.operators.frames import Tables, create_small_df, union_by_name
from martwright.quality import expectations as expect
from martwright.quality.expectations import ERROR, WARN, Expectation, TableView, View
from martwright.storage.scratch import materialize

MODEL_TESTS = "model_tests"
GATED_MODELS = ("dim_product", "fct_orders", "fct_inventory_snapshot")

_VIOLATIONS_SCHEMA = "suite string, check_name string, severity string, record_key string, text_value string, number_value double"


def catalog_suite() -> list[Expectation]:
    """Return row count, key, price and category checks for the product dimension. Out-of-range margins only warn."""
    products_table = "dim_product"
    return [
        expect.row_count_at_least(products_table, 100),
        expect.not_null(products_table, "sku"),
        expect.unique(products_table, ["sku"]),
        expect.positive(products_table, "msrp"),
        expect.positive(products_table, "unit_cost"),
        expect.in_table(products_table, "category", CATEGORIES, "category"),
        expect.in_range(products_table, "gross_margin", 0.2, 0.8, WARN),
    ]


def sales_suite() -> list[Expectation]:
    """Return row count, key, quantity, price, channel and SKU checks for the order-line fact table."""
    sales_table = "fct_orders"
    return [
        expect.row_count_at_least(sales_table, 1000),
        expect.not_null(sales_table, "order_line_key"),
        expect.unique(sales_table, ["order_line_key"], long_keys=True),
        expect.positive(sales_table, "quantity"),
        expect.positive(sales_table, "unit_price"),
        expect.in_set(sales_table, "channel", CHANNELS),
        expect.foreign_key(sales_table, "sku", "dim_product", "sku"),
    ]


def inventory_suite() -> list[Expectation]:
    """Return snapshot date, on-hand quantity and SKU checks for the inventory fact table."""
    inventory_table = "fct_inventory_snapshot"
    return [
        expect.not_null(inventory_table, "snapshot_date"),
        expect.in_range(inventory_table, "on_hand_units", 0, 100000, ERROR),
        expect.foreign_key(inventory_table, "sku", "dim_product", "sku"),
    ]


def gate_suites() -> dict[str, list[Expectation]]:
    """Return the suites whose errors fail the quality gate."""
    return {
        "catalog": catalog_suite(),
        "sales": sales_suite(),
        "inventory": inventory_suite(),
    }


def raw_lines_suite() -> list[Expectation]:
    """Return checks on the typed, uncleaned ``lines``, for invalid rows that cleaning keeps out of the fact table."""
    return [
        expect.row_count_at_least("lines", 1000),
        expect.not_null("lines", "order_id"),
        expect.not_null("lines", "sku"),
        expect.unique("lines", ORDER_ITEMS.key),
        expect.positive("lines", "quantity"),
        expect.positive("lines", "unit_price"),
        expect.in_set("lines", "_source", ["csv", "api"]),
        expect.in_range("lines", "discount_pct", 0, 1, WARN),
        expect.foreign_key("lines", "sku", "clean_products", "sku"),
        expect.foreign_key("lines", "order_id", "clean_orders", "order_id"),
    ]


def coverage_gap_suite() -> list[Expectation]:
    """Return checks for issues that the standard suites miss because the models drop or tolerate the affected rows."""

    def find_orders_without_lines(tables: Tables) -> DataFrame:
        return tables["orders"].join(
            tables["order_items"].select("order_id").distinct(), "order_id", "left_anti"
        )

    def find_sold_skus_without_stock_count(tables: Tables) -> DataFrame:
        return tables["mart_sku_velocity"].filter(
            (col("units_28d") > 0) & col("on_hand_units").isNull()
        )

    def find_orphan_inventory(tables: Tables) -> DataFrame:
        return tables["inventory_snapshots"].join(
            tables["products"], "sku", "left_anti"
        )

    missing_state_count = count_if(coalesce("customer_state", lit("")) == "")
    unknown_channel_count = count_if(
        col("channel").isNull() | ~col("channel").isin(*CHANNELS)
    )
    return [
        Expectation(
            "state_missing",
            TableView("orders"),
            missing_state_count,
            WARN,
            "orders without a destination state",
        ),
        expect.no_rows(
            "order_without_lines",
            find_orders_without_lines,
            WARN,
            "orders without any valid line",
        ),
        Expectation(
            "unknown_channel",
            TableView("orders"),
            unknown_channel_count,
            ERROR,
            "orders on a channel without a fee rate",
        ),
        expect.no_rows(
            "selling_without_stock_count",
            find_sold_skus_without_stock_count,
            WARN,
            "products that sell but have no stock count",
        ),
        expect.no_rows(
            "stock_of_unknown_sku",
            find_orphan_inventory,
            ERROR,
            "stock counts of unknown products",
        ),
    ]


def reconciliation_suite() -> list[Expectation]:
    """Return consistency checks across the stored models, which catch stale models left by an earlier build."""
    non_empty_models = (
        "dim_product",
        "fct_orders",
        "mart_sku_velocity",
        "mart_channel_performance",
    )
    return [
        *(expect.row_count_at_least(model, 1) for model in non_empty_models),
        expect.foreign_key("fct_orders", "sku", "mart_sku_velocity", "sku"),
        expect.foreign_key("fct_orders", "order_date", "dim_date", "date_day"),
        expect.sql_expectation(
            "lines_without_units",
            "SELECT count_if(quantity <= 0) FROM {fct_orders}",
            detail="returns or empty lines that reached the fact",
        ),
        expect.sql_expectation(
            "velocity_units_off",
            """SELECT int(sum(units) <> 0) FROM (
                SELECT sku, quantity AS units FROM {fct_orders}
                UNION ALL SELECT sku, -units_lifetime FROM {mart_sku_velocity})
            GROUP BY sku""",
            detail="products whose units in the velocity mart differ from those in the fact",
        ),
        expect.sql_expectation(
            "velocity_margin_off",
            """SELECT int(sum(margin) <> 0) FROM (
                SELECT sku, line_net_margin AS margin FROM {fct_orders}
                UNION ALL SELECT sku, -net_margin_lifetime FROM {mart_sku_velocity})
            GROUP BY sku""",
            detail="products whose margin in the velocity mart differs from that in the fact",
        ),
        expect.sql_expectation(
            "channel_revenue_off",
            """SELECT int(sum(revenue) <> 0) FROM (
                SELECT channel, line_gross AS revenue FROM {fct_orders}
                UNION ALL SELECT channel, -gross_revenue FROM {mart_channel_performance})
            GROUP BY channel""",
            detail="channels whose revenue in the mart differs from that in the fact",
        ),
    ]


_PRIMARY_KEYS = {
    "dim_product": "sku",
    "dim_channel": "channel",
    "dim_date": "date_day",
    "fct_orders": "order_line_key",
    "mart_sku_velocity": "sku",
    "mart_channel_performance": "channel",
}
_RECORD_KEYS = _PRIMARY_KEYS | {
    "fct_inventory_snapshot": "concat(string(snapshot_date), '|', sku)"
}
_OTHER_REQUIRED_COLUMNS = {
    "dim_product": ("category", "msrp", "gross_margin"),
    "fct_orders": ("sku", "quantity", "unit_price"),
    "fct_inventory_snapshot": ("sku",),
}
_ACCEPTED_VALUES = {
    ("dim_product", "category"): CATEGORIES,
    ("mart_sku_velocity", "stockout_risk"): RISK_CLASSES,
}
_FOREIGN_KEYS = {
    ("fct_orders", "sku"): "dim_product",
    ("fct_orders", "channel"): "dim_channel",
    ("fct_inventory_snapshot", "sku"): "dim_product",
}


def model_tests() -> list[Expectation]:
    """Return the schema tests for the models, named ``model.column.test``. Only ``not_null`` fails on nulls."""
    tests = {}
    for model, key in _PRIMARY_KEYS.items():
        tests[model, key, "unique"] = expect.unique(
            model, [key], skip_null=True, long_keys=key == "order_line_key"
        )
        tests[model, key, "not_null"] = expect.not_null(model, key)
    for model, columns in _OTHER_REQUIRED_COLUMNS.items():
        for column in columns:
            tests[model, column, "not_null"] = expect.not_null(model, column)
    for (model, column), allowed in _ACCEPTED_VALUES.items():
        tests[model, column, "accepted_values"] = expect.accepted_values(
            model, column, allowed
        )
    for (model, column), parent_table in _FOREIGN_KEYS.items():
        tests[model, column, "relationships"] = expect.foreign_key(
            model, column, parent_table, column, skip_null=True
        )
    return [
        replace(test, name=".".join(name_parts)) for name_parts, test in tests.items()
    ]


def run_model_tests(star: Star) -> DataFrame:
    """Run the model tests and return one row per model, column and test."""
    name_parts = split("expectation", r"\.")
    return check(star, {MODEL_TESTS: model_tests()}).select(
        name_parts[0].alias("model"),
        name_parts[1].alias("column_name"),
        name_parts[2].alias("test"),
        "violations",
        "success",
    )


def check(star: Star, suites: Mapping[str, Sequence[Expectation]]) -> DataFrame:
    """Evaluate suites against a star schema. Tables read by multiple views are computed only once."""
    all_expectations = [
        expectation for suite in suites.values() for expectation in suite
    ]
    columns_by_table: dict[str, set[str]] = defaultdict(set)
    views_by_table: dict[str, set[View]] = defaultdict(set)
    for expectation in all_expectations:
        for table, column in expectation.reads or ():
            columns_by_table[table].add(column)
            views_by_table[table].add(expectation.view)
    has_undeclared_reads = any(
        expectation.reads is None for expectation in all_expectations
    )
    shared_tables = {
        table: star.reusable(
            table,
            *(
                star[table].columns
                if has_undeclared_reads
                else sorted(columns_by_table[table])
            ),
        )
        for table in views_by_table
        if len(views_by_table[table]) > 1
    }
    return expect.evaluate(suites, ChainMap(shared_tables, star))


def violations(star: Star, suites: Mapping[str, Sequence[Expectation]]) -> DataFrame:
    """Return one row per violation, with the failing value and, for record-level checks, the record key."""
    violation_dfs = (
        _listed(star, suite_name, rule)
        for suite_name, rules in suites.items()
        for rule in rules
        if rule.offenders
    )
    return union_by_name(
        [create_small_df(star.spark, [], _VIOLATIONS_SCHEMA), *violation_dfs]
    )


def _listed(star: Star, suite_name: str, rule: Expectation) -> DataFrame:
    violations_df = rule.offenders.view(star)
    column = rule.offenders.column
    table = rule.offenders.table
    check_name = (
        " ".join(rule.name.rsplit(".", 1)) if suite_name == MODEL_TESTS else rule.name
    )
    output_cols = {
        "suite": lit(suite_name),
        "check_name": lit(check_name),
        "severity": lit(rule.severity),
    }
    if table in _RECORD_KEYS:
        output_cols["record_key"] = F.expr(_RECORD_KEYS[table]).cast("string")
    if column and isinstance(violations_df.schema[column].dataType, NumericType):
        output_cols["number_value"] = col(column).cast("double")
    elif column:
        output_cols["text_value"] = col(column).cast("string")
    return violations_df.select(
        *(expr.alias(name) for name, expr in output_cols.items())
    )


def check_raw_lines(star: Star) -> DataFrame:
    """Evaluate ``raw_lines_suite``. The order lines are parsed once and reused across views."""
    lines_df = ORDER_ITEMS.typed(star.raw("order_items")).select(
        *ORDER_ITEMS.key, "discount_pct", "_source"
    )
    tables = {
        "lines": materialize(lines_df),
        "clean_products": star["products"],
        "clean_orders": star["orders"],
    }
    return expect.evaluate({"raw_lines": raw_lines_suite()}, tables)
