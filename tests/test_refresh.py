"""Test the daily refresh: persisted outputs, failure and resume behaviour, and the CLI."""

import json
from collections import Counter

import pytest

from martwright import cli
from martwright.plans import queries
from martwright.storage.lake import Lake
from tests import support
from tests.support import line, order, product, snapshot, write_tables


@pytest.fixture(scope="module")
def sound_dir(tmp_path_factory):
    """Write a minimal dataset that passes the quality gate; one low-margin product triggers a warning."""
    return write_tables(
        tmp_path_factory.mktemp("sound"),
        products=[
            *(product(f"P-{i}") for i in range(100)),
            product("THIN", "20", "19"),
        ],
        orders=[order(f"O-{i}") for i in range(10)],
        order_items=[line(f"O-{i % 10}", f"P-{i // 10}") for i in range(1000)],
        inventory_snapshots=[snapshot("2026-01-01", "P-1")],
    )


def test_failed_run_reports_failures_and_persists_violations(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        products=[
            product("A"),
            product("B", cost="19", category="Kites"),
            product("C", cost=None, category="Kites"),
        ],
        order_items=[line("O", "A"), line("O", "A"), line("O", "A", "0")],
        inventory_snapshots=[snapshot("2026-01-01", "A", "-4")],
    )
    assert (
        cli.main(
            ["refresh", "--input", data_dir, "--lake", str(tmp_path / "lake")], spark
        )
        == cli.EXIT_GATE_FAILED
    )
    stdout = capsys.readouterr().out
    assert "order_items: 3 rows in, 1 out, 2 rejected" in stdout
    assert "FAILED (error) catalog: dim_product.category in set, 2 violations" in stdout
    violations_df = spark.read.parquet(
        str(tmp_path / "lake" / "quality" / "violations")
    ).drop("suite")
    assert Counter(map(tuple, violations_df.collect())) == Counter(
        [
            ("dim_product row count >= 100", "error", None, None, 3),
            ("fct_orders row count >= 1000", "error", None, None, 0),
            ("dim_product.unit_cost > 0", "error", "C", None, None),
            *(
                ("dim_product.category in set", "error", sku, "Kites", None)
                for sku in "BC"
            ),
            ("dim_product.gross_margin in [0.2, 0.8]", "warn", "B", None, 0.05),
            (
                "fct_inventory_snapshot.on_hand_units in [0, 100000]",
                "error",
                "2026-01-01|A",
                None,
                -4,
            ),
            ("dim_product.category accepted_values", "error", None, "Kites", None),
            ("dim_product.gross_margin not_null", "error", "C", None, None),
        ]
    )
