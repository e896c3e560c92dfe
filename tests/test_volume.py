"""Tests for shuffle and storage volume. All test data is synthetic."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright.audits.queries import orphan_sku_matches
from martwright.baskets.queries import frequent_bundles
from martwright.cleaning.rules import RULES
from martwright.entities import ENTITIES
from martwright.incremental.merged import MergedTables
from martwright.models.marts import get_latest_stock
from martwright.models.star import Star
from martwright.operators import itemsets
from martwright.operators.frames import create_small_df
from martwright.operators.graph import page_rank
from martwright.operators.sieve import split_by_bloom_filter
from martwright.quality import suites
from martwright.quality.expectations import evaluate, foreign_key, unique
from martwright.reports.queries import margin_at_historical_cost
from martwright.session import overridden
from martwright.storage.lake import Lake
from martwright.storage.scratch import IterationCheckpointer, materialize
from martwright.storage.warehouse import Warehouse, sort_partitions_by_month
from tests.support import line, order, product, write_tables
from tests.test_scaling import (
    LARGE_SCALE_SETTINGS,
    get_final_plan,
    get_shuffle_row_counts,
)


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark, words):
    values = [None, None, 7, *range(300)]
    keys_df = create_small_df(spark, zip([None, 7, 7, *range(0, 600, 10)]), "id int")
    splits = split_by_bloom_filter(
        create_small_df(spark, zip(values), "id long"), keys_df, words
    )
    candidate_ids, unmatched_ids = ([row.id for row in df.collect()] for df in splits)
    assert Counter(candidate_ids + unmatched_ids) == Counter(values)
    assert unmatched_ids and not {None, 7, *range(0, 300, 10)} & set(unmatched_ids)


def test_monthly_partitioning_avoids_shuffle(spark, tmp_path):
    days_df = spark.range(0, 900, 1, 2).selectExpr(
        "date_add(date'2026-01-01', int(id % 90)) AS day"
    )
    sorted_df = sort_partitions_by_month(days_df, "day")
    assert "Exchange" not in get_final_plan(sorted_df)
    saved_df = Warehouse.at(spark, str(tmp_path)).save("days", sorted_df, "day")
    assert (saved_df.count(), len(saved_df.inputFiles())) == (900, 6)


def test_orphan_sku_matches_aggregates_before_anti_join(spark, odd_dir):
    with overridden(spark, LARGE_SCALE_SETTINGS):
        plan = get_final_plan(orphan_sku_matches(spark, odd_dir))
    assert "LeftAnti" in plan and not re.search(
        r"LeftAnti.*unit_price", plan, re.DOTALL
    )


def test_historical_cost_period_join_uses_sort_merge_not_broadcast(spark, odd_dir):
    plan = get_final_plan(margin_at_historical_cost(spark, odd_dir))
    assert re.search(r"SortMergeJoin \[[^]]*_period", plan) and not re.search(
        r"BroadcastHashJoin \[[^]]*_period", plan
    )


def test_page_rank_checkpoints_contain_only_numeric_columns(spark, monkeypatch):
    states = []
    advance = IterationCheckpointer.advance
    monkeypatch.setattr(
        IterationCheckpointer,
        "advance",
        lambda self, df: states.append(df) or advance(self, df),
    )
    scores_df = page_rank(
        create_small_df(
            spark, [("tent", "tarp", 3)], "source string, target string, weight int"
        )
    )
    assert {row.node: row.score for row in scores_df.collect()} == pytest.approx(
        {"tent": 0.5, "tarp": 0.5}
    )
    assert {dtype for state_df in states for _, dtype in state_df.dtypes} == {
        "bigint",
        "double",
    }


def assert_only_repeated_keys_are_shuffled(spark, rules):
    (rule,) = (
        rule
        for rule in rules
        if "unique" in rule.name and "order_line_key" in rule.name
    )
    lines_df = spark.range(5003).selectExpr("md5(string(id % 5000)) AS order_line_key")
    result_df = evaluate({"keys": [rule]}, {"fct_orders": lines_df})
    assert [row.violations for row in result_df.collect()] == [3]
    assert max(get_shuffle_row_counts(result_df)) < 100


def test_sales_suite_shuffles_only_duplicate_line_keys(spark):
    assert_only_repeated_keys_are_shuffled(spark, suites.sales_suite())


def test_hash_collisions_are_not_counted_as_duplicates(spark):
    # Hashing skips nulls, so the first two rows collide.
    df = create_small_df(
        spark,
        [("a", None), (None, "a"), (None, None), (None, None)],
        "x string, y string",
    )
    rules = {
        "keys": [
            unique("rows", ["x", "y"], skip_null=skip, long_keys=True)
            for skip in (False, True)
        ]
    }
    assert [row.violations for row in evaluate(rules, {"rows": df}).collect()] == [1, 0]


def test_model_tests_shuffle_only_duplicate_line_keys(spark):
    assert_only_repeated_keys_are_shuffled(spark, suites.model_tests())


def test_merged_mart_selects_latest_inventory_before_product_join(spark, tmp_path):
    with redirect_stdout(io.StringIO()) as explain_output:
        MergedTables(Lake.at(spark, str(tmp_path))).star()["mart_sku_velocity"].explain(
            "extended"
        )
    plan = (
        explain_output.getvalue()
        .split("== Analyzed Logical Plan ==")[1]
        .split("== Optimized")[0]
    )
    assert "max_by(" in plan[plan.index("Join Inner") :]


def measure_final_count_shuffles(spark, monkeypatch):
    """Return the column names and row count of each shuffle in the final pair-counting step.

    Each of 1000 pairs occurs in one small basket, with its two items in different large baskets.
    Only one additional pair meets the minimum support.
    """
    small_df = spark.range(2000).selectExpr("id div 2 AS basket", "id AS item")
    large_df = spark.range(4000).selectExpr(
        "-1 - id % 4 AS basket", "id div 4 * 2 + id % 2 AS item"
    )
    basket_items_df = small_df.union(large_df).union(
        create_small_df(spark, [(5000, 0), (5000, 2)], small_df.schema)
    )
    cooccurrence = itemsets.Cooccurrence(basket_items_df, min_baskets=3)
    materialized_dfs = []
    monkeypatch.setattr(
        itemsets,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            cooccurrence.pairs().collect()
            == materialized_dfs[-1].collect()
            == [(0, 2, 3)]
        )
    with redirect_stdout(io.StringIO()) as plan:
        materialized_dfs[-1].explain("formatted")
    counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)\)\n.*- Exchange \((\d+)\)",
        plan.getvalue(),
    )
    columns = dict(
        re.findall(r"\((\d+)\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue())
    )
    return [
        (set(re.findall(r"(\w+)#", columns[exchange_id])), float(count))
        for count, exchange_id in counts
    ]


def test_probe_rows_without_large_basket_match_are_pruned_before_shuffle(
    spark, monkeypatch
):
    shuffles = measure_final_count_shuffles(spark, monkeypatch)
    assert (
        max(count for columns, count in shuffles if {"basket", "item_a"} <= columns)
        < 50
    )


def test_pairs_absent_from_large_baskets_are_not_reaggregated(spark, monkeypatch):
    shuffles = measure_final_count_shuffles(spark, monkeypatch)
    assert (
        max(
            count
            for columns, count in shuffles
            if "item_a" in columns and columns & {"sum", "max"}
        )
        < 50
    )


def test_foreign_key_check_aggregates_before_join(spark):
    tables = {
        "lines": spark.range(5000).selectExpr("id % 5 AS sku"),
        "products": spark.range(4).toDF("sku"),
    }
    result_df = evaluate(
        {"parents": [foreign_key("lines", "sku", "products", "sku")]}, tables
    )
    plan = get_final_plan(result_df)
    assert [row.violations for row in result_df.collect()] == [1000]
    assert plan.index("Join") < plan.index("partial_count")


def get_shuffle_row_counts_for_column(column, executed_df):
    """Return the row count of each shuffle that includes ``column``. The DataFrame must already have been collected."""
    with redirect_stdout(io.StringIO()) as plan:
        executed_df.explain("formatted")
    counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)\)\n.*- Exchange \((\d+)\)",
        plan.getvalue(),
    )
    columns = dict(
        re.findall(r"\((\d+)\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue())
    )
    return [
        float(count)
        for count, exchange_id in counts
        if column in re.findall(r"(\w+)#", columns[exchange_id])
    ]


@pytest.mark.parametrize("entity", ENTITIES)
def test_bulk_cleaning_matches_standard_cleaning(spark, odd_dir, entity):
    raw_df = Star.over_extracts(spark, odd_dir).raw(entity)
    bulk_df = RULES[entity].clean_in_bulk(raw_df)
    standard_df = RULES[entity].clean(raw_df)
    assert bulk_df.dtypes == standard_df.dtypes
    assert Counter(bulk_df.toJSON().collect()) == Counter(
        standard_df.toJSON().collect()
    )


def test_listing_duplicate_keys_does_not_shuffle_unique_keys_at_scale(spark):
    lines_df = spark.range(5003).selectExpr("md5(string(id % 5000)) AS key")
    with overridden(spark, LARGE_SCALE_SETTINGS):
        duplicates_df = unique("lines", ["key"], long_keys=True).offenders.view(
            {"lines": lines_df}
        )
        assert {row.key for row in duplicates_df.collect()} == {
            row.key for row in lines_df.head(3)
        }
    assert max(get_shuffle_row_counts_for_column("key", duplicates_df)) < 10


def test_frequent_bundles_counts_orders_once_and_prunes_non_extendable_itemsets(
    spark, tmp_path, monkeypatch
):
    baskets = ["ABC"] * 10 + ["AB"] * 60 + ["C"] * 30
    data_dir = write_tables(
        tmp_path,
        products=[product(sku) for sku in "ABC"],
        orders=[order(str(number)) for number in range(100)],
        order_items=[
            line(str(number), sku)
            for number, skus in enumerate(baskets)
            for sku in skus
        ],
    )
    row_counts = []
    original_cls = itemsets.Cooccurrence
    monkeypatch.setattr(
        itemsets,
        "Cooccurrence",
        lambda df, *args: row_counts.append(df.count()) or original_cls(df, *args),
    )
    bundles_df = frequent_bundles(spark, data_dir)
    support = {
        "".join(filter(None, row[:4])): row.support for row in bundles_df.collect()
    }
    assert support == {"AB": 0.7, "AC": 0.1, "BC": 0.1, "ABC": 0.1}
    assert row_counts == [180, 20, 0]
    assert not get_shuffle_row_counts_for_column("basket", bundles_df)
