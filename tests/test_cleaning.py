"""Tests for the cleaning rules on handcrafted rows. The corrupted values are synthetic test data."""

import math

import pytest

from martwright.cleaning import defects, queries
from martwright.cleaning.rules import RULES
from martwright.entities import ENTITIES, clean_schema
from martwright.operators.frames import create_small_df
from martwright.sources.tables import read_raw
from tests.support import collect_by_key, line, collect_dicts, write_tables


def test_quarantine_preserves_raw_values_and_lists_all_rejection_reasons(
    spark, tmp_path
):
    rows = [
        line("1", None, "two", "N/A"),
        line("2", " A", "0.9", "$0.004"),
        line(None, "A", discount="?"),
    ]
    rejected = collect_by_key(
        "order_id",
        queries.quarantine_order_items(spark, write_tables(tmp_path, order_items=rows)),
    )
    assert {
        key: (row["sku"], row["unit_price"], row["reasons"])
        for key, row in rejected.items()
    } == {
        "1": (None, "N/A", "sku_missing,quantity_unreadable,price_unreadable"),
        "2": (" A", "$0.004", "quantity_not_positive,price_not_positive"),
    }


@pytest.mark.parametrize("entity", ENTITIES)
def test_cleaned_output_matches_declared_schema(spark, empty_dir, entity):
    cleaned_df = RULES[entity].clean(read_raw(spark, empty_dir, entity))
    assert cleaned_df.dtypes == create_small_df(spark, [], clean_schema(entity)).dtypes


def assert_near_rate(defect_count, row_count, rate):
    assert abs(defect_count - row_count * rate) <= 3 + 5 * math.sqrt(row_count * rate)


def test_injects_defects_at_configured_rates(spark, medium_dir, tmp_path):
    dirty_rows = collect_dicts(
        queries.inject_line_defects(spark, medium_dir, str(tmp_path))
    )
    first_copies = [row for row in dirty_rows if row["copy_no"] == 1]
    assert_near_rate(len(dirty_rows) - len(first_copies), len(first_copies), 0.005)
    assert_near_rate(
        sum(row["dirty_sku"] == f" {row['sku']} " for row in first_copies),
        len(first_copies),
        0.02,
    )
    assert_near_rate(
        sum(row["dirty_quantity"] != row["quantity"] for row in first_copies),
        len(first_copies),
        0.006,
    )
    assert_near_rate(
        sum(row["dirty_unit_price"].startswith("$") for row in first_copies),
        len(first_copies),
        0.004,
    )
    assert {
        row["dirty_quantity"]
        for row in first_copies
        if row["dirty_quantity"] != row["quantity"]
    } == {-2, -1, 0}
    assert all(
        row["dirty_unit_price"].lstrip("$") == f"{row['unit_price']:.2f}"
        for row in dirty_rows
    )
    assert spark.read.parquet(f"{tmp_path}/spoiled/orders").count() > 20_000


def test_corrupt_orders_nulls_customer_state_at_configured_rate(spark):
    orders_df = spark.range(20_000).selectExpr(
        "string(id) AS order_id", "'CA' AS customer_state"
    )
    assert_near_rate(
        defects.corrupt_orders(orders_df).filter("customer_state IS NULL").count(),
        20_000,
        0.015,
    )
    with pytest.raises(ValueError, match="padded_sku"):
        defects.DefectRates(padded_sku=2)
