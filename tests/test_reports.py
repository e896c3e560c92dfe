"""Test reports against hand-computed results."""

import pytest

from martwright.audits.queries import feed_stalls, stock_count_coverage
from martwright.inventory.queries import purchase_priorities, safety_stock, stock_aging
from martwright.reports.queries import revenue_bridge
from tests.support import (
    collect_by_key,
    run_date,
    line,
    order,
    product,
    snapshot,
    write_tables,
)


def test_revenue_bridge_decomposes_change_by_driver(spark, tmp_path):
    january_lines = [
        line("jan", "kept", "10", "5.00"),
        line("jan", "dropped", "1", "7.00"),
    ]
    february_lines = [
        line("feb", "kept", "12", "4.50"),
        line("feb", "launched", "2", "10.00"),
    ]
    data_dir = write_tables(
        tmp_path,
        products=[product(sku) for sku in ("kept", "dropped", "launched")],
        orders=[order("jan", "2026-01-31"), order("feb", "2026-02-01")],
        order_items=january_lines + february_lines,
    )
    months = collect_by_key("year_month", revenue_bridge(spark, data_dir))
    assert list(months["2026-02"].values())[2:] == [57, 10, -6, 20, -7, 74]
    assert set(months) == {"2026-01", "2026-02"}


def test_only_variable_demand_requires_safety_stock(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        products=[product(sku) for sku in ("even", "weekly", "unsold")],
        orders=[order(str(day), run_date(day)) for day in range(91)],
        order_items=[
            *(line(str(day), "even") for day in range(91)),
            *(line(str(day), "weekly", "7") for day in range(0, 91, 7)),
        ],
    )
    rows = collect_by_key("sku", safety_stock(spark, data_dir))
    assert rows["weekly"]["daily_deviation"] == pytest.approx(6**0.5)
    stock_thresholds = {
        sku: (row["safety_units"], row["reorder_point"]) for sku, row in rows.items()
    }
    assert stock_thresholds == {"even": (0, 21), "weekly": (19, 40), "unsold": (0, 0)}


def test_feed_stalls_detects_low_or_zero_volume(spark, tmp_path):
    daily_counts = {"ebay": [9, 9, 9, 1, 0, 26, 9, 9], "etsy": [9, 9, 2, 9, 9, 9, 9, 0]}
    orders = [
        order("O", channel=channel, run=day)
        for channel, counts in daily_counts.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    assert sorted(
        feed_stalls(spark, write_tables(tmp_path, orders=orders)).collect()
    ) == [
        ("orders", "ebay", run_date(3), run_date(4), 2, 1, 18, False),
        ("orders", "etsy", run_date(7), run_date(7), 1, 0, 9, True),
    ]


def test_product_is_stale_after_one_week_without_valid_stock_count(spark, tmp_path):
    snapshot_days = {"patchy": [0, 2, 10], "paused": [3], "stopped": [1, 2]}
    snapshots = [
        snapshot(run_date(day), sku)
        for sku in snapshot_days
        for day in snapshot_days[sku]
    ]
    data_dir = write_tables(
        tmp_path,
        products=[product(sku) for sku in (*snapshot_days, "never")],
        inventory_snapshots=[*snapshots, snapshot(run_date(10), "stopped", "n/a")],
    )
    assert {
        row.sku: (row.status, row.missed_days)
        for row in stock_count_coverage(spark, data_dir).collect()
    } == {
        "patchy": ("current", 8),
        "paused": ("current", 0),
        "stopped": ("stale", 0),
        "never": ("never_counted", None),
    }


def test_stock_aging_uses_fifo(spark, tmp_path):
    # Of 30 opening units, 25 are sold; 20 more arrive by day 10 and 8 more by day 50.
    data_dir = write_tables(
        tmp_path,
        products=[product("A", cost="2.00")],
        orders=[order("O", run_date(30))],
        order_items=[line("O", "A", "25")],
        inventory_snapshots=[
            snapshot(run_date(day), "A", units)
            for day, units in {0: "30", 10: "50", 50: "33"}.items()
        ],
    )
    assert stock_aging(spark, data_dir).collect() == [
        ("A", run_date(50), 33, 8, 20, 0, 5, 0.0)
    ]


def test_purchase_priorities_rank_by_earliest_stockout(spark, tmp_path):
    stock_by_sku = {"unsold": "0", "low": "2", "out": "-1", "plenty": "500"}
    data_dir = write_tables(
        tmp_path,
        products=[
            product(sku, cost=None if sku == "low" else "1.00") for sku in stock_by_sku
        ],
        orders=[order("O")],
        order_items=[line("O", sku) for sku in ("low", "out", "plenty")],
        inventory_snapshots=[
            snapshot(run_date(0), sku, units) for sku, units in stock_by_sku.items()
        ],
    )
    assert sorted(purchase_priorities(spark, data_dir).collect()) == [
        (1, "out", 0.0, 64, 64.0, 64.0),
        (2, "low", 2.0, 61, None, 64.0),
        (3, "unsold", None, 20, 20.0, 84.0),
    ]


def test_revenue_bridge_includes_months_with_no_channel_sales(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        products=[product("A")],
        orders=[order("jan", "2026-01-31"), order("mar", "2026-03-01")],
        order_items=[line("jan", "A", "1", "1000"), line("mar", "A", "1", "100")],
    )
    months = sorted(revenue_bridge(spark, data_dir).collect())
    changes = [(row.gained, row.lost, row.gross_revenue) for row in months]
    assert changes == [(1000, 0, 1000), (0, -1000, 0), (100, 0, 100)]
    assert (
        sum(
            row.volume_effect + row.price_effect + row.gained + row.lost
            for row in months
        )
        == 100
    )


def test_safety_stock_excludes_days_before_product_launch(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        products=[product("new"), product("slow")],
        orders=[order(str(day), run_date(day)) for day in (0, *range(186, 200))],
        order_items=[
            line("0", "slow"),
            *(line(str(day), "new", "10") for day in range(186, 200)),
        ],
    )
    rows = (
        safety_stock(spark, data_dir)
        .select("sku", "days_on_sale", "avg_daily_units", "reorder_point")
        .collect()
    )
    assert sorted(rows) == [("new", 14, 10, 210), ("slow", 91, 0, 0)]


def test_feed_stalls_detects_feed_inactive_for_most_of_its_history(spark, tmp_path):
    orders = [order("O", channel="ebay", run=day) for day in range(4)] * 9 + [
        order("O", run=9)
    ]
    stalls = feed_stalls(spark, write_tables(tmp_path, orders=orders)).collect()
    assert stalls == [("orders", "ebay", run_date(4), run_date(9), 6, 0, 54, True)]


def test_opening_stock_is_new_after_launch_and_aged_only_when_known_to_be_old(
    spark, tmp_path
):
    snapshot_days = {
        "old": [0, 56],
        "undated": [0, 55],
        "launched": [55, 56],
        "counted once": [20],
        "sold earlier": [56],
    }
    data_dir = write_tables(
        tmp_path,
        products=map(product, snapshot_days),
        orders=[order("O", run_date(3))],
        order_items=[line("O", "sold earlier")],
        inventory_snapshots=[
            snapshot(run_date(day), sku, "100")
            for sku in snapshot_days
            for day in snapshot_days[sku]
        ],
    )
    assert {row.sku: row[3:7] for row in stock_aging(spark, data_dir).collect()} == {
        "old": (0, 0, 100, 0),
        "undated": (0, 0, 0, 100),
        "launched": (100, 0, 0, 0),
        "counted once": (100, 0, 0, 0),
        "sold earlier": (0, 0, 0, 100),
    }
