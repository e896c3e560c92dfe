"""Boundary condition tests for reports, with hand-calculated expected results."""

import pytest

from martwright.audits import queries as audits
from martwright.inventory import queries as inventory
from martwright.reports import queries as reports
from tests.support import run_date, line, order, product, snapshot, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Run a query and return the selected columns as a set of tuples. Inputs default to one product and one order."""

    def run_query(query, columns, **tables):
        data_dir = write_tables(
            tmp_path, **{"products": [product("A")], "orders": [order("O")], **tables}
        )
        rows = [
            tuple(row)
            for row in query(spark, data_dir).select(*columns.split()).collect()
        ]
        assert len(rows) == len(set(rows))
        return set(rows)

    return run_query


def make_snapshots(sku, on_hand_by_day):
    return [
        snapshot(run_date(day), sku, units) for day, units in on_hand_by_day.items()
    ]


def test_subtotals_count_distinct_orders_and_separate_null_category_from_total(run):
    products = [product("A"), product("B", category=None, cost=None)]
    lines = [line("O", "A"), line("O", "B")]
    rows = run(
        reports.margin_subtotals,
        "total_level category orders cogs",
        products=products,
        order_items=lines,
    )
    assert {row for row in rows if row[0] >= 6} == {
        (6, "Tents", 1, 8),
        (6, None, 1, None),
        (7, None, 1, 8),
    }


def test_discount_bands_include_their_upper_bound(run):
    discounts = [None, "0", "0.10", "0.1001", "0.25", "0.2501", "1", "1.01", "-0.01"]
    lines = [
        line("O", "A", str(2**i), discount=discount)
        for i, discount in enumerate(discounts)
    ]
    bands = run(reports.discount_band_margin, "band units", order_items=lines)
    assert bands == {
        ("none", 1 + 2),
        ("low", 4),
        ("mid", 8 + 16),
        ("high", 32 + 64),
        ("invalid", 128 + 256),
    }


def test_loss_making_listings_exclude_break_even_and_break_channel_ties_by_name(run):
    prices = {"walmart": "9.00", "ebay": "10.00", "faire": "20.00", "amazon": "20.00"}
    assert run(
        reports.loss_making_listings,
        "channel net_margin best_channel",
        products=[product("A", cost="8.70")],
        orders=[order(channel, channel=channel) for channel in prices],
        order_items=[
            line(channel, "A", price=price) for channel, price in prices.items()
        ],
    ) == {("walmart", -0.78, "amazon")}


def test_historical_cost_takes_effect_at_extract_timestamp(run):
    order_timestamps = {
        "older": "2026-01-01 05:00:00",
        "before": "2026-01-11 05:59:59",
        "at": "2026-01-11 06:00:00",
    }
    assert run(
        reports.margin_at_historical_cost,
        "current_cogs historical_cogs",
        products=[product("A", cost="1"), product("A", cost="10", run=10)],
        orders=[order(*header) for header in order_timestamps.items()],
        order_items=[line(order_id, "A") for order_id in order_timestamps],
    ) == {(30, 12)}


def test_top_skus_break_ties_and_report_previous_rank_outside_top_ten(run):
    skus = "ABCDEFGHIJK"
    assert run(
        reports.top_skus_by_channel,
        "sales_rank sku previous_rank",
        products=[product(sku) for sku in skus],
        orders=[order("O"), order("later", "2026-02-01")],
        order_items=[
            *(line("O", sku, price="21" if sku == "K" else "20") for sku in skus),
            line("later", "J"),
        ],
    ) == {
        *((rank, sku, None) for rank, sku in enumerate("KABCDEFGHI", 1)),
        (1, "J", 11),
    }


def test_abc_class_ends_when_cumulative_share_reaches_threshold(run):
    lines = [
        line("O", sku, price=price)
        for sku, price in {"P": "79", "Q": "15", "R": "5", "S": "1"}.items()
    ]
    classes = run(
        reports.sku_abc_classes,
        "sku abc_class",
        products=map(product, "PQRST"),
        order_items=lines,
    )
    assert classes == set(zip("PQRST", "AABCC"))
    lines = [
        line("O", sku, price=price)
        for sku, price in {"P": "80", "Q": "15", "R": "5"}.items()
    ]
    classes = run(
        reports.sku_abc_classes,
        "sku abc_class",
        products=map(product, "PQR"),
        order_items=lines,
    )
    assert classes == set(zip("PQR", "ABC"))


def test_null_and_blank_states_are_grouped_together(run):
    orders = [
        order(str(i), state=state) for i, state in enumerate([None, " ", "CA", "ca"])
    ]
    lines = [line(str(i), "A") for i in range(4)]
    states = run(
        reports.state_sales,
        "customer_state orders revenue_share",
        orders=orders,
        order_items=lines,
    )
    assert states == {(None, 2, 0.5), ("CA", 1, 0.25), ("ca", 1, 0.25)}


def test_price_outliers_require_five_lines_and_over_threefold_deviation_from_median(
    run,
):
    prices = {
        "A": ["2.99", "3", "8", "10", "27", "27.01"],
        "few": ["1", "9", "10", "99"],
    }
    lines = [line("O", sku, price=price) for sku in prices for price in prices[sku]]
    tables = {"products": map(product, prices), "order_items": lines}
    assert run(reports.price_outlier_lines, "unit_price median_price", **tables) == {
        (2.99, 9),
        (27.01, 9),
    }


def test_gaps_and_null_counts_do_not_end_a_stockout(run):
    snapshots = make_snapshots("A", {0: "1", 1: "0", 2: None, 5: "-2", 7: "4", 8: "0"})
    episodes = run(
        inventory.stockout_episodes,
        "start_date snapshots duration_days",
        inventory_snapshots=snapshots,
    )
    assert episodes == {(run_date(1), 2, 6), (run_date(8), 1, 1)}


def test_snapshot_applies_to_next_day_through_last_sale_date(run):
    assert run(
        inventory.stockout_lost_sales,
        "stocked_days out_days lost_units lost_list_value",
        orders=[order("stocked", run_date(1)), order("out", run_date(3))],
        order_items=[line("stocked", "A", "7"), line("out", "A", "1")],
        inventory_snapshots=make_snapshots("A", {0: "9", 1: "2", 2: "0", 3: "0"}),
    ) == {(2, 1, 2.5, 50)}


def test_backtest_horizon_equals_lead_time(run):
    snapshots = (
        make_snapshots("A", {0: "5", 21: "0"})
        + make_snapshots("B", {0: "5", 21: "1", 22: "0"})
        + make_snapshots("C", {0: "5"})
    )
    columns = "cases stockouts avg_days_to_stockout"
    cases = run(
        inventory.stockout_risk_backtest,
        columns,
        products=map(product, "ABC"),
        inventory_snapshots=snapshots,
    )
    assert cases == {(2, 1, 21)}


def test_orphan_line_gets_all_matching_flags_but_only_first_reconciliation_status(run):
    lines = [
        line("O", "A"),
        line("O", "A"),
        line("O", "A", "0"),
        line(None, "a"),
        line("odd", "A"),
        line("odd", "B"),
    ]
    tables = {"orders": [order("O"), order("odd", channel=None)], "order_items": lines}
    flags = run(
        audits.orphan_order_lines, "sku no_order no_product no_channel", **tables
    )
    assert flags == {
        ("a", True, True, False),
        ("A", False, False, True),
        ("B", False, True, True),
    }
    expected_valid_totals = {
        (status, 1, 20)
        for status in ("duplicate", "no_order", "no_product", "no_channel", "in_fact")
    }
    status_totals = run(
        audits.revenue_reconciliation, "fate row_count gross_revenue", **tables
    )
    assert status_totals == {("invalid", 1, None), *expected_valid_totals}


def test_suggests_sku_only_for_unique_match(run):
    assert run(
        audits.orphan_sku_matches,
        "sku candidates suggested_sku",
        products=map(product, ["A-1", "B-1", "B1", "--"]),
        order_items=[line("O", sku) for sku in ("a\t1", "b-1", "?")],
    ) == {("a\t1", 1, "A-1"), ("b-1", 2, None), ("?", 0, None)}


def test_price_repair_audit_reports_first_matching_outcome(run):
    lines = [
        line("O", "A", price=price)
        for price in ("-0.00", "(5.00)", "$1,299.00", "12.30", None)
    ]
    assert run(audits.price_repair_audit, "shape outcome", order_items=lines) == {
        ("-9.9", "rejected"),
        ("(9.9)", "sign_lost"),
        ("$9,9.9", "repaired"),
        ("9.9", "plain"),
        (None, "rejected"),
    }


def test_line_is_late_only_if_it_first_arrives_after_next_run(run):
    assert run(
        audits.late_revenue_by_day,
        "lines late_lines late_revenue max_lag_days",
        orders=[order("O"), order("slow", run=2)],
        order_items=[
            line("O", "A"),
            line("O", "A", run=9),
            line("slow", "A", price="5"),
        ],
    ) == {(2, 1, 5, 2)}


def test_month_end_reports_include_restatements_from_extract_month_onward(run):
    # Extracts arrive in January, February and April. One line has a late-arriving product, and one order changes channel.
    assert run(
        reports.replay_month_end_reports,
        "report_month year_month channel orders units cogs",
        products=[
            product("A"),
            product("A", cost="9", run=100),
            product("B", cost=None, run=40),
        ],
        orders=[
            order("O"),
            order("moved"),
            order("moved", "2026-02-01", "etsy", run=40),
            order("B only"),
        ],
        order_items=[
            line("O", "A"),
            line("O", "A", "2", run=40),
            line("moved", "A", "4"),
            line("B only", "B", "8"),
        ],
    ) == {
        ("2026-01", "2026-01", "amazon", 2, 5, 40),
        ("2026-02", "2026-01", "amazon", 2, 11, 24),
        ("2026-02", "2026-02", "etsy", 1, 4, 32),
        ("2026-04", "2026-01", "amazon", 2, 11, 27),
        ("2026-04", "2026-02", "etsy", 1, 4, 36),
    }
