"""Data lake layout: one Parquet folder per layer and entity."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright.concurrency import run_concurrently
from martwright.entities import (
    CATEGORIES,
    CATEGORIES_SCHEMA,
    LINEAGE_COLUMNS,
    SOURCE_COLUMNS,
    clean_schema,
    raw_schema,
)
from martwright.storage import files, scratch

RAW = "raw"
CLEAN = "clean"
QUARANTINE = "quarantine"
LISTS = "lists"
QUALITY = "quality"
INCREMENTAL = "incremental"

# Raw-layer batch ID for the full load written by a refresh. Streaming batches use numeric IDs.
FULL_LANDING = "full"


@dataclass(frozen=True)
class Lake:
    """The root folder for all data that a job stores."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Lake:
        """Return the lake at ``root`` or, by default, a new scratch lake that is deleted on application exit."""
        return cls(
            spark,
            files.qualify_path(
                spark,
                str(root) if root else scratch.create_scratch_folder(spark, "lake"),
            ),
        )

    def path(self, *parts: str) -> str:
        """Return a path under the lake root."""
        return files.join(self.root, *parts)

    def write(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's folder with ``df`` and return a DataFrame that reads the written files."""
        df.write.mode("overwrite").options(**files.PARQUET_OPTIONS).parquet(
            self.path(layer, name)
        )
        return self.spark.read.schema(df.schema).parquet(self.path(layer, name))

    def write_all(
        self, layer: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write several tables to a layer concurrently."""
        return run_concurrently(
            self.spark, tables, lambda name: self.write(layer, name, tables[name])
        )

    def write_raw(
        self, tables: Mapping[str, DataFrame], batch_id: int | str = FULL_LANDING
    ) -> dict[str, DataFrame]:
        """Overwrite one batch of the raw layer. Each batch has its own partition, so others are unaffected."""
        written_tables = self.write_all(
            RAW, {f"{name}/batch={batch_id}": df for name, df in tables.items()}
        )
        return dict(zip(tables, written_tables.values(), strict=True))

    def raw(self, entity: str) -> DataFrame:
        """Read an entity from the raw layer: the latest full load plus all streaming batches."""
        raw_df = self.spark.read.schema(raw_schema(entity)).parquet(
            self.path(RAW, entity)
        )
        return raw_df.select(*SOURCE_COLUMNS[entity], *LINEAGE_COLUMNS)

    def clean(self, entity: str) -> DataFrame:
        """Read an entity from the clean layer."""
        return self.spark.read.schema(clean_schema(entity)).parquet(
            self.path(CLEAN, entity)
        )

    def categories(self) -> DataFrame:
        """Read the snapshot of accepted categories taken when the raw layer was loaded."""
        return self.spark.read.schema(CATEGORIES_SCHEMA).parquet(
            self.path(LISTS, CATEGORIES)
        )
