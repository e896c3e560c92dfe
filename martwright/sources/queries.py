"""Ingest or inspect the sources in ``data_dir``. Data lands in the lake at ``lake_dir``, a scratch lake by default."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.entities import ENTITIES
from martwright.operators.frames import union_by_name
from martwright.sources.registry import get_source_reader
from martwright.storage.lake import Lake
