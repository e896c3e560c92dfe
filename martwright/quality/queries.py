"""Run the quality checks on the extracts in ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.models.star import Star
from martwright.quality import suites
from martwright.quality.expectations import Expectation
from martwright.storage.warehouse import Warehouse

_RESULT_COLUMNS = ("expectation", "severity", "violations", "success")


def _run_suite(
    spark: SparkSession, data_dir: str, name: str, suite: Sequence[Expectation]
) -> DataFrame:
    return suites.check(Star.over_extracts(spark, data_dir), {name: suite})


def quality_catalog_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seven expectations on the product dimension."""
    return _run_suite(spark, data_dir, "catalog", suites.catalog_suite()).select(
        *_RESULT_COLUMNS
    )


def quality_sales_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seven expectations on the order-line fact table."""
    return _run_suite(spark, data_dir, "sales", suites.sales_suite()).select(
        *_RESULT_COLUMNS
    )


def quality_inventory_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three expectations on the inventory fact table."""
    return _run_suite(spark, data_dir, "inventory", suites.inventory_suite()).select(
        *_RESULT_COLUMNS
    )


def quality_custom_suite(
    spark: SparkSession, data_dir: str, more: Sequence[Expectation] = ()
) -> DataFrame:
    """Evaluate checks for issues that the standard suites miss, plus any custom expectations in ``more``."""
    return _run_suite(
        spark, data_dir, "custom", [*suites.coverage_gap_suite(), *more]
    ).select(*_RESULT_COLUMNS, "detail")


def quality_raw_lines_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each type of expectation on the raw order lines, before cleaning removes invalid rows."""
    return suites.check_raw_lines(Star.over_extracts(spark, data_dir)).select(
        *_RESULT_COLUMNS
    )


def quality_reconciliation_suite(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build all models and reconcile the marts and dimensions with the order-line fact table."""
    star = Star.over_extracts(spark, data_dir)
    star.store(Warehouse.at(spark, lake_dir))
    return suites.check(star, {"reconciliation": suites.reconciliation_suite()}).select(
        *_RESULT_COLUMNS
    )


def model_tests(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build all models and run their uniqueness, not-null, accepted-values and relationship tests."""
    star = Star.over_extracts(spark, data_dir)
    star.store(Warehouse.at(spark, lake_dir))
    return suites.run_model_tests(star)
