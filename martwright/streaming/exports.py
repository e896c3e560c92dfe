"""Ingest CSV exports as they arrive and propagate them to the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martwright.entities import SOURCE_COLUMNS, raw_schema
from martwright.operators.frames import union_by_name
from martwright.plans.refresh import LANDED, Input, Refresh
from martwright.plans.serving import served_star
from martwright.sources import csv_exports
from martwright.sources.landing import stamped
from martwright.sources.tables import get_table_path
from martwright.storage import files
from martwright.storage.lake import FULL_LANDING, RAW
from martwright.storage.scratch import staged
from martwright.storage.warehouse import Warehouse
from martwright.streaming.job import StreamJob, create_batch_writer


class CsvLanding(StreamJob):
    """Appends the records of each incoming file to the lake's raw layer exactly once.

    Each batch overwrites its own partition of each raw table, so retries are idempotent. A file's arrival time is
    used as its extraction time, because a stream cannot know whether more files will arrive in the same folder.
    """

    name = "csv_exports"

    def writers(self) -> dict[str, DataStreamWriter]:
        for entity in SOURCE_COLUMNS:
            files.make_folder(self.spark, self.lake.path(RAW, entity))
        exports_df = self.file_stream(
            get_table_path(self.data_dir, csv_exports.FILES_TABLE),
            csv_exports.FILES_SCHEMA,
        )
        timestamped_df = exports_df.withColumnRenamed("dropped_at", "_extracted_at")
        records_df = csv_exports.export_records(
            timestamped_df, "file_id", "folder_id", "_extracted_at"
        )
        return {"raw": create_batch_writer(records_df, self._land)}

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, partition_by=["entity"]) as records_df:
            self.lake.write_raw(stamped(csv_exports.as_extract(records_df)), batch_id)

    def result(self) -> DataFrame:
        """Return control totals per ingested file: record, null field and character counts."""
        records_df = union_by_name(
            self._record_sizes(entity) for entity in SOURCE_COLUMNS
        )
        return records_df.groupBy("file_id", "folder_id", "entity").agg(
            count("*").alias("records"),
            F.sum("nulls").alias("null_fields"),
            F.sum("chars").alias("total_chars"),
        )

    def _record_sizes(self, entity: str) -> DataFrame:
        columns = SOURCE_COLUMNS[entity]
        reader = self.spark.read.schema(
            f"{raw_schema(entity)}, file_id bigint, folder_id bigint, batch string"
        )
        streamed_df = reader.parquet(self.lake.path(RAW, entity)).filter(
            col("batch") != FULL_LANDING
        )
        return streamed_df.select(
            "file_id",
            "folder_id",
            lit(entity).alias("entity"),
            sum(col(name).isNull().cast("int") for name in columns).alias("nulls"),
            length(concat_ws("", *columns)).alias("chars"),
        )


class ExportsToMarts(CsvLanding):
    """Ingests files like ``CsvLanding``, sharing its checkpoint, and then refreshes the warehouse.

    A catch-up run ingests the whole backlog and refreshes once; a long-running job refreshes after every batch.
    The quality gate validates full tables, so each refresh costs as much as the daily one. Set the trigger interval
    accordingly.
    """

    name = "exports_to_marts"
    _keeps_running = False

    def path(self, *parts: str) -> str:
        return self.lake.path("streams", CsvLanding.name, *parts)

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        self._keeps_running = every is not None
        return super().start(every)

    def conclude(self) -> DataFrame:
        self._refresh()
        return self.result()

    def result(self) -> DataFrame:
        """Return the SKU velocity mart from the latest refresh, even if it failed the quality gate."""
        return served_star(Warehouse(self.lake), ignore_gate=True)["mart_sku_velocity"]

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._land(batch_df, batch_id)
        if self._keeps_running:
            self._refresh()

    def _refresh(self) -> None:
        Refresh(Warehouse(self.lake), Input(LANDED, self.data_dir)).catch_up()
