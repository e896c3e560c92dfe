"""Run all or part of the refresh from ``data_dir`` into the lake at ``lake_dir`` (a scratch lake by default)."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.business import LEAD_TIME_DAYS
from martwright.concurrency import run_concurrently
from martwright.entities import CATEGORIES, ENTITIES
from martwright.models.staging import STAGING_MODELS
from martwright.models.star import Star
from martwright.operators.frames import (
    cast_decimals_to_double,
    create_small_df,
    union_by_name,
)
from martwright.quality.suites import run_model_tests
from martwright.storage.lake import CLEAN, LISTS, QUALITY
from martwright.storage.warehouse import Warehouse
