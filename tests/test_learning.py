"""Test ML models for holdout accuracy, absence of data leakage, and reproducibility."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from martwright.entities import ENTITIES
from martwright.learning import queries
from martwright.learning.categories import category_suggestion
from martwright.learning.forecast import demand_forecast
from martwright.learning.segments import sku_segments
from martwright.learning.smoothing import ALPHAS, demand_smoothing
from martwright.learning.stockouts import stockout_prediction
from tests.support import (
    assert_rows,
    collect_by_key,
    run_date,
    run_sql_definition,
    line,
    order,
    product,
    read_table,
    collect_dicts,
    snapshot,
    write_tables,
)

MODELS = [
    demand_smoothing,
    demand_forecast,
    stockout_prediction,
    sku_segments,
    category_suggestion,
]


def copy_with_changes(data_dir, output_dir, **transforms):
    """Copy a data directory, applying optional per-entity row transforms and randomizing the row order."""
    tables = {entity: read_table(data_dir, f"raw_{entity}") for entity in ENTITIES}
    for entity, rows in tables.items():
        rows[:] = map(transforms.get(entity, tuple), rows)
        random.Random(8).shuffle(rows)
    return write_tables(
        output_dir,
        **tables,
        catalog_categories=read_table(data_dir, "catalog_categories"),
    )


def make_order_inflator(order_ids):
    """Return a row transform that multiplies the raw line quantities of the given orders by ten."""
    return lambda row: (
        (*row[:2], f"{row[2]}0", *row[3:])
        if row[0] in order_ids and (row[2] or "").isdigit()
        else row
    )


def reference_smoothing_fit(series):
    fits = []
    for alpha in ALPHAS:
        level, error = float(series[0]), 0.0
        for value in series[1:]:
            error = error + (value - level) ** 2
            level = alpha * value + (1 - alpha) * level
        fits.append(
            {
                "alpha": alpha,
                "squared_error": error if error >= 1e-9 else 0.0,
                "weekly_units": level,
            }
        )
    min_error = min(fit["squared_error"] for fit in fits)
    return next(fit for fit in fits if fit["squared_error"] <= min_error * (1 + 1e-9))


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_smoothing_matches_iterative_reference(request, spark, data):
    data_dir = request.getfixturevalue(f"{data}_dir")
    sales = run_sql_definition(data_dir, "daily_units")
    last_day = max(row["order_date"] for row in sales)
    weekly_units = defaultdict(lambda: defaultdict(int))
    for row in sales:
        weekly_units[row["sku"]][(last_day - row["order_date"]).days // 7] += row[
            "units"
        ]
    series = {
        sku: [units[week] for week in range(max(units), -1, -1)]
        for sku, units in weekly_units.items()
    }
    expected = [
        {"sku": sku, "weeks": len(values), **reference_smoothing_fit(values)}
        for sku, values in series.items()
    ]
    assert_rows(queries.demand_smoothing(spark, data_dir), expected, tolerance=1e-10)


def test_category_suggestions_ignore_case_and_padding_and_handle_missing_titles(
    spark, tmp_path
):
    titles = {"Tents": "Light Tent", "Tarps": "Light Tarp"}
    labeled = [
        product(f"{name}-{n}", category=name, title=title)
        for name, title in titles.items()
        for n in range(9)
    ]
    unlabeled_titles = ["hex tarp", "  HEX TARP ", None, ""]
    unlabeled = [
        product(str(n), category=None, title=title)
        for n, title in enumerate(unlabeled_titles)
    ]
    rows = collect_by_key(
        "sku",
        queries.category_suggestion(
            spark, write_tables(tmp_path, products=labeled + unlabeled)
        ),
    )
    assert [rows[sku]["suggested_category"] for sku in "01"] == ["Tarps", "Tarps"]
    assert (
        rows["2"]["suggested_category"]
        == rows["3"]["suggested_category"]
        in ("Tents", "Tarps")
    )


@pytest.fixture(scope="module")
def one_sale_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("one_sale"),
        products=[product("A")],
        orders=[order("O")],
        order_items=[line("O", "A")],
        inventory_snapshots=[
            snapshot("2026-01-01", "A"),
            snapshot("2026-01-22", "A", None),
        ],
    )


def assert_valid_metrics(rows):
    assert rows
    for row in rows:
        assert all(
            math.isfinite(value) for value in row.values() if isinstance(value, float)
        )
        assert all(
            row.get(name, 0) >= 0
            for name in ("test_forecast", "next_forecast", "probability", "segment")
        )


def test_forecast_beats_baseline_with_only_three_growing_products(spark, tmp_path):
    weeks = range(40)
    data_dir = write_tables(
        tmp_path,
        products=map(product, "123"),
        orders=[order(str(week), run_date(7 * week)) for week in weeks],
        order_items=[
            line(str(week), sku, str(10 + int(sku) * week))
            for week in weeks
            for sku in "123"
        ],
    )
    for row in queries.demand_forecast(spark, data_dir).collect():
        assert (
            abs(row.test_forecast - row.actual_units)
            < abs(row.baseline_units - row.actual_units) / 2
        )
