"""Load a table from the extracts before a cutoff timestamp, then apply the later extracts incrementally."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.cleaning.rules import ORDERS
from martwright.entities import ENTITIES
from martwright.incremental.merged import MergedTables
from martwright.operators.frames import cast_decimals_to_double
from martwright.sources.tables import read_raw
from martwright.storage.lake import INCREMENTAL, Lake

DEFAULT_SINCE = datetime(2026, 3, 1, tzinfo=timezone.utc)


def mart_sku_velocity_incremental(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    since: datetime = DEFAULT_SINCE,
) -> DataFrame:
    """Return the velocity mart after applying the extracts from ``since`` onward as deltas to stored daily sales."""
    is_new = col("_extracted_at") >= since
    tables = MergedTables(Lake.at(spark, lake_dir))
    for batch_filter in (~is_new, is_new):
        tables.merge(
            {
                entity: read_raw(spark, data_dir, entity).filter(batch_filter)
                for entity in ENTITIES
            }
        )
    return cast_decimals_to_double(tables.star()["mart_sku_velocity"])
