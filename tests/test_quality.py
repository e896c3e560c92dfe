"""Test data quality expectations, suites and the quality gate."""

import json
from datetime import date

import pytest

from martwright.operators.frames import create_small_df
from martwright.quality import expectations as expect
from martwright.quality import queries, suites
from tests.support import assert_rows, collect_by_key, run_sql_definition


@pytest.fixture
def tables(spark):
    rows = [(70, 0.0, "tarp"), (70, 2.5, "tent"), (70, 2.5, "stove")]
    rows += [(81, 40.0, "tent"), (81, 40.01, "tent"), (95, None, "tent")]
    keys = [(None,), (None,), ("tent",), ("it's",), ("it's",)]
    return {
        "parcels": create_small_df(
            spark, rows, "crate int, kilos double, goods string"
        ),
        "gaps": create_small_df(spark, keys, "goods string"),
        "none": create_small_df(spark, [], "goods string"),
    }


def violations(tables, *expectations):
    suites_by_name = {
        str(index): [expectation] for index, expectation in enumerate(expectations)
    }
    results = collect_by_key("suite", expect.evaluate(suites_by_name, tables))
    assert all(row["success"] == (row["violations"] == 0) for row in results.values())
    return [results[suite]["violations"] for suite in suites_by_name]


def test_violation_counts_per_expectation_type(tables):
    assert violations(
        tables,
        expect.positive("parcels", "kilos"),
        expect.unique("parcels", ["crate"]),
        expect.unique("parcels", ["crate", "goods"]),
        expect.in_set("parcels", "goods", ["tarp", "stove"]),
        expect.not_null("parcels", "crate"),
        expect.not_null("parcels", "kilos"),
        expect.in_range("parcels", "kilos", 2.5, 40),
        expect.row_count_at_least("parcels", 6),
        expect.row_count_at_least("parcels", 7),
        expect.no_rows("big", lambda dfs: dfs["parcels"].filter("kilos > 1")),
        expect.sql_expectation(
            "stray", "SELECT count(*) FROM {parcels} ANTI JOIN {gaps} USING (goods)"
        ),
        expect.sql_expectation("nothing", "SELECT 1 FROM {none}"),
    ) == [2, 2, 1, 4, 0, 1, 2, 0, 1, 4, 2, 0]


def test_null_handling_per_expectation_type(tables):
    assert violations(
        tables,
        expect.unique("gaps", ["goods"]),
        expect.unique("gaps", ["goods"], skip_null=True),
        expect.foreign_key("gaps", "goods", "parcels", "goods"),
        expect.foreign_key("gaps", "goods", "parcels", "goods", skip_null=True),
        expect.foreign_key("gaps", "goods", "gaps", "goods"),
        expect.in_set("gaps", "goods", ["it's"]),
        expect.in_set("gaps", "goods", []),
        expect.in_table("gaps", "goods", "parcels", "goods"),
        expect.accepted_values("gaps", "goods", ["tent"]),
        expect.accepted_values("gaps", "goods", "none"),
    ) == [2, 1, 4, 2, 2, 1, 3, 2, 1, 2]


def test_empty_table_fails_only_row_count_expectation(tables):
    assert violations(
        tables,
        expect.row_count_at_least("none", 1),
        expect.not_null("none", "goods"),
        expect.unique("none", ["goods"]),
        expect.foreign_key("none", "goods", "parcels", "goods"),
    ) == [1, 0, 0, 0]


def test_rejects_unknown_severity(spark):
    with pytest.raises(ValueError, match="severity"):
        expect.not_null("parcels", "crate", "fatal")


def test_custom_suite_accepts_additional_expectations(spark, odd_dir):
    extra_expectation = expect.no_rows(
        "dear",
        lambda tables: tables["dim_product"].filter("msrp > 1e6"),
        "warn",
        "implausible prices",
    )
    results_df = queries.quality_custom_suite(spark, odd_dir, more=[extra_expectation])
    extra_result = {
        "expectation": "dear",
        "severity": "warn",
        "violations": 1,
        "success": False,
    }
    assert_rows(
        results_df.drop("detail"),
        [*run_sql_definition(odd_dir, "blind_spot_violations"), extra_result],
    )
