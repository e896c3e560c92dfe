"""Compare approximate query results with exact reference values."""

from collections import defaultdict

import pytest

from martwright.audits.queries import approx_column_profile
from martwright.baskets.queries import anchor_product_rank
from martwright.reports.queries import (
    approx_active_assortment,
    approx_order_value_quantiles,
)
from tests.support import assert_rows, run_sql_definition, collect_dicts, query_duckdb
from tests.test_operators import reference_page_rank


@pytest.fixture(params=["medium", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_column_profile(spark, data_dir):
    profiles = {
        (row["table_name"], row["column_name"]): row
        for row in collect_dicts(approx_column_profile(spark, data_dir))
    }
    assert len(profiles) == 22
    for expected in run_sql_definition(data_dir, "exact_column_profile"):
        profile = profiles.pop((f"raw_{expected['entity']}", expected["column_name"]))
        assert all(
            profile[name] == expected[name]
            for name in ("row_count", "null_count", "padded_count", "max_length")
        )
        assert_close_count(profile["approx_distinct"], expected["distinct_values"])
    assert all(
        list(empty_profile.values())[2:] == [0, 0, 0, None, 0]
        for empty_profile in profiles.values()
    )


def test_active_assortment(spark, data_dir):
    windows = {
        (row["date_day"], row["channel"]): row
        for row in collect_dicts(approx_active_assortment(spark, data_dir))
    }
    for expected in run_sql_definition(data_dir, "exact_active_assortment"):
        window = windows.pop((expected["date_day"], expected["channel"]))
        assert window["lines_28d"] == expected["lines_28d"]
        assert_close_count(window["approx_skus_28d"], expected["skus_28d"])
    assert not windows


def test_order_value_quantiles(spark, data_dir):
    run_sql_definition(data_dir, "exact_sales")
    groups = defaultdict(list)
    query = "SELECT channel, year_month, order_id, sum(line_gross) AS value FROM exact_sales GROUP BY ALL ORDER BY 4"
    for row in query_duckdb(data_dir, query):
        groups[row["channel"], row["year_month"]].append(row["value"])
    for row in collect_dicts(approx_order_value_quantiles(spark, data_dir)):
        values = groups.pop((row["channel"], row["year_month"]))
        assert row["orders"] == len(values)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            rank_errors = (
                abs(rank - quantile * len(values))
                for rank, value in enumerate(values, 1)
                if value == row[name]
            )
            assert min(rank_errors) <= 0.005 * len(values) + 1
    assert not groups


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_anchor_scores_match_reference_page_rank(request, spark, data):
    data_dir = request.getfixturevalue(f"{data}_dir")
    edges = [
        (row["sku"], row["partner_sku"], row["shared_orders"])
        for row in run_sql_definition(data_dir, "partner_counts")
    ]
    scores_df = anchor_product_rank(spark, data_dir)
    expected = reference_page_rank(edges) if edges else []
    columns = ("sku", "neighbours", "score")
    assert_rows(
        scores_df,
        [dict(zip(columns, row, strict=True)) for row in expected],
        tolerance=1e-9,
    )
