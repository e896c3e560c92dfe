"""Test the warehouse models against hand-computed results."""

from datetime import date

import pytest

from martwright.models import queries
from martwright.models.star import Star
from martwright.storage.warehouse import Warehouse
from tests.support import (
    collect_by_key,
    run_date,
    line,
    order,
    product,
    collect_dicts,
    run_timestamp,
    snapshot,
    write_tables,
)

LAST_DAY = 60

# SKU -> (units sold keyed by days before LAST_DAY, on-hand units, expected days of cover, expected stockout risk).
VELOCITY_CASES = {
    "never_sold": ({}, "50", None, "no_recent_sales"),
    "sold_28_days_ago": ({28: 5}, "50", None, "no_recent_sales"),
    "window_edges": ({6: 1, 7: 2, 27: 4, 28: 8}, "50", 200.0, "healthy"),
    "out_of_stock": ({0: 28}, "0", 0.0, "reorder_now"),
    "oversold": ({0: 16}, "-1", -1.8, "reorder_now"),
    "just_short": ({0: 28}, "20", 20.0, "reorder_now"),
    "one_lead_time": ({0: 28}, "21", 21.0, "watch"),
    "a_hair_short_in_floating_point": ({0: 116}, "87", 21.0, "reorder_now"),
    "two_lead_times": ({0: 28}, "42", 42.0, "healthy"),
    "count_unreadable": ({0: 28}, "n/a", None, "healthy"),
    "never_counted": ({0: 28}, None, None, "healthy"),
}


@pytest.fixture(scope="module")
def velocity_dir(tmp_path_factory):
    stock_by_sku = {
        sku: stock for sku, (_, stock, *_) in VELOCITY_CASES.items() if stock
    }
    return write_tables(
        tmp_path_factory.mktemp("velocity"),
        products=[product(sku) for sku in VELOCITY_CASES],
        orders=[
            *(order(f"O-{age}", run_date(LAST_DAY - age)) for age in range(30)),
            order("no lines", run_date(99)),
        ],
        order_items=[
            line(f"O-{age}", sku, str(units))
            for sku, (sales, *_) in VELOCITY_CASES.items()
            for age, units in sales.items()
        ],
        inventory_snapshots=[
            *(
                snapshot(run_date(LAST_DAY), sku, stock, run=61)
                for sku, stock in stock_by_sku.items()
            ),
            *(snapshot(run_date(1), sku, "999", run=70) for sku in stock_by_sku),
        ],
    )


def test_velocity_windows_days_of_cover_and_stockout_risk(spark, velocity_dir):
    mart = collect_by_key("sku", queries.mart_sku_velocity(spark, velocity_dir))
    assert {
        sku: (row["days_of_cover"], row["stockout_risk"]) for sku, row in mart.items()
    } == {sku: case[2:] for sku, case in VELOCITY_CASES.items()}
    boundary_row = mart["window_edges"]
    metrics = ("units_7d", "units_28d", "units_lifetime", "avg_daily_velocity_28d")
    assert [boundary_row[name] for name in metrics] == [1, 7, 15, 0.25]


def test_lead_time_shifts_both_risk_thresholds(spark, velocity_dir):
    mart = collect_by_key(
        "sku", queries.mart_sku_velocity(spark, velocity_dir, lead_time_days=22)
    )
    assert [
        mart[sku]["stockout_risk"] for sku in ("one_lead_time", "two_lead_times")
    ] == ["reorder_now", "watch"]
    with pytest.raises(ValueError, match="lead time"):
        queries.mart_sku_velocity(spark, velocity_dir, lead_time_days=0)


def test_net_margin_is_computed_from_unrounded_fee(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        products=[product("A", cost="0.40"), product("B", cost="tbd")],
        orders=[
            order("O", "2026-01-31T23:30:00-08:00", " Etsy"),
            order("elsewhere", channel="market"),
        ],
        order_items=[
            line("O", "A", price="1.00", discount=None),
            line("O", "B"),
            line("O", "C"),
            line("elsewhere", "A"),
        ],
    )
    fact = collect_by_key("sku", queries.fct_orders(spark, data_dir))
    assert set(fact) == {"A", "B"}
    assert (fact["A"]["order_date"], fact["A"]["discount_pct"]) == (date(2026, 2, 1), 0)
    assert [
        fact["A"][name] for name in ("channel_fee", "line_cost", "line_net_margin")
    ] == [0.07, 0.4, 0.54]
    assert [
        fact["B"][name] for name in ("channel_fee", "line_cost", "line_net_margin")
    ] == [1.3, None, None]


def test_dim_date_has_no_gaps_and_weeks_start_on_sunday(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        orders=[order("1", "2024-02-27"), order("2", "2024-03-03", channel=None)],
    )
    calendar = collect_by_key("date_day", queries.dim_date(spark, data_dir))
    assert len(calendar) == 6
    assert list(calendar[date(2024, 3, 3)].values())[1:] == [2024, 3, 3, 0, "2024-03"]


def test_product_history_adds_version_only_when_tracked_column_changes(spark, tmp_path):
    revisions = [
        product("A", cost="8", run=0),
        product("A", cost="8.00", title="Renamed", run=1),
        product("A", cost=None, run=2),
        product("A", msrp="0", run=3),
        product("A", cost="8", run=4),
    ]
    history = collect_by_key(
        "version_no",
        queries.product_history(spark, write_tables(tmp_path, products=revisions)),
    )
    assert {
        version: (row["unit_cost"], row["valid_from"].day, row["is_current"])
        for version, row in history.items()
    } == {
        1: (8, 1, False),
        2: (None, 3, False),
        3: (8, 5, True),
    }
    assert history[1]["valid_to"] == run_timestamp(2).replace(tzinfo=None)


def test_rebuild_overwrites_all_partitions(spark, odd_dir, velocity_dir, tmp_path):
    queries.fct_orders(spark, odd_dir, str(tmp_path))
    rebuilt_count = queries.fct_orders(spark, velocity_dir, str(tmp_path)).count()
    assert (
        rebuilt_count
        == Warehouse.at(spark, str(tmp_path)).table("fct_orders").count()
        == 13
    )
    assert spark.read.parquet(f"{tmp_path}/warehouse/fct_orders").count() == 13


def test_reusable_table_is_materialized_once(spark, velocity_dir):
    star = Star.over_extracts(spark, velocity_dir)
    wide_df = star.reusable("fct_orders", "sku", "quantity")
    narrow_df = star.reusable("fct_orders", "sku")
    assert wide_df.inputFiles() == narrow_df.inputFiles()
