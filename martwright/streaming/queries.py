"""Run a streaming job until it has caught up with ``data_dir``, and return its stored result.

When rerun with the same ``lake_dir``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import cast_decimals_to_double
from martwright.storage.lake import Lake
from martwright.streaming.exports import CsvLanding, ExportsToMarts
from martwright.streaming.job import StreamJob
from martwright.streaming.lines import ExtractQuality, LineCleaning
from martwright.streaming.stock import LatestInventory, ReorderAlerts
from martwright.streaming.velocity import SkuVelocity


def _run_stream_job(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, lake_dir: str | None
) -> DataFrame:
    return cast_decimals_to_double(job_cls(Lake.at(spark, lake_dir), data_dir).run())


def stream_csv_exports(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming CSV file once and return one row of control totals per file."""
    return _run_stream_job(CsvLanding, spark, data_dir, lake_dir)


def stream_exports_to_marts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest new CSV files, refresh and validate the warehouse, and return its velocity mart."""
    return _run_stream_job(ExportsToMarts, spark, data_dir, lake_dir)


def stream_clean_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the clean order lines, deduplicated across micro-batches. Invalid rows are quarantined."""
    return _run_stream_job(LineCleaning, spark, data_dir, lake_dir)


def stream_extract_quality(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the share of invalid lines in each extract, flagging extracts that exceed the threshold."""
    return _run_stream_job(ExtractQuality, spark, data_dir, lake_dir)


def stream_latest_inventory(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each product's current stock position."""
    return _run_stream_job(LatestInventory, spark, data_dir, lake_dir)


def stream_reorder_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return alerts that open when a product's stock falls to its reorder point and clear when it recovers."""
    return _run_stream_job(ReorderAlerts, spark, data_dir, lake_dir)


def stream_sku_velocity(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute sales velocity and stockout risk from a stream of order lines."""
    return _run_stream_job(SkuVelocity, spark, data_dir, lake_dir)
