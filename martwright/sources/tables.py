"""Parquet source readers. A data folder contains one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.entities import (
    CATEGORIES,
    CATEGORIES_SCHEMA,
    ENTITIES,
    LINEAGE_COLUMNS,
    raw_schema,
)
from martwright.sources.extract import Extract
from martwright.storage import files


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return files.join(data_dir, f"{table}.parquet")


def get_raw_path(data_dir: str, entity: str) -> str:
    """Return the path of an entity's raw extracts in ``data_dir``."""
    return get_table_path(data_dir, f"raw_{entity}")


def read_raw(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read all extracts of an entity as string columns plus lineage columns."""
    return spark.read.schema(raw_schema(entity)).parquet(get_raw_path(data_dir, entity))


def read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted product categories with their planned price and cost."""
    return spark.read.schema(CATEGORIES_SCHEMA).parquet(
        get_table_path(data_dir, CATEGORIES)
    )


def _list_available_entities(spark: SparkSession, data_dir: str) -> list[str]:
    return [
        entity
        for entity in ENTITIES
        if files.exists(spark, get_raw_path(data_dir, entity))
    ]


def read_extracts(spark: SparkSession, data_dir: str) -> Extract:
    """Read the ``extracts`` source: historical extracts with their lineage preserved."""
    return Extract(
        "extracts",
        {
            entity: read_raw(spark, data_dir, entity)
            for entity in _list_available_entities(spark, data_dir)
        },
    )


def read_parquet_dump(spark: SparkSession, data_dir: str) -> Extract:
    """Read the ``parquet`` source: one dump of the four tables, with any column types. Its lineage is reset."""
    tables = {
        entity: spark.read.parquet(get_raw_path(data_dir, entity))
        for entity in _list_available_entities(spark, data_dir)
    }
    return Extract(
        "parquet", {entity: df.drop(*LINEAGE_COLUMNS) for entity, df in tables.items()}
    )
