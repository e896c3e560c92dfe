"""Base class and helpers for streaming jobs: file streams, checkpoints and triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martwright.entities import raw_schema
from martwright.session import overridden
from martwright.sources.tables import get_raw_path
from martwright.storage import files
from martwright.storage.keyed import KeyedTable
from martwright.storage.lake import Lake
from martwright.storage.scratch import staged

# State grows with the number of keys, so keep it on disk in RocksDB and checkpoint only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that stream new files from the tables in ``data_dir`` and write their output to a lake.

    ``files_per_batch`` limits the micro-batch size, so a large backlog is not processed as one huge batch.
    """

    name: str

    def __init__(
        self, lake: Lake, data_dir: str, files_per_batch: int | None = None
    ) -> None:
        self.spark = lake.spark
        self.lake = lake
        self.data_dir = data_dir
        self._files_per_batch = files_per_batch

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start the queries with trigger interval ``every`` (e.g. '1 minute'), or with ``availableNow`` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writers = self.writers()
        missing_settings = {
            name: value
            for name, value in _STATE_SETTINGS.items()
            if self.spark.conf.get(name, None) is None
        }
        # A query captures the session settings at startup, so they can be restored afterwards.
        with overridden(self.spark, missing_settings):
            return [
                writer.option("checkpointLocation", self.path("checkpoints", name))
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def run(self, every: str | None = None) -> DataFrame:
        """Start the queries, await termination and return the result. If any query fails, all are stopped."""
        queries = self.start(every)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=5)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.conclude()

    def conclude(self) -> DataFrame:
        """Run any work deferred until the backlog is processed, then return the result."""
        return self.result()

    def path(self, *parts: str) -> str:
        """Return a path under the job's folder."""
        return self.lake.path("streams", self.name, *parts)

    def raw_stream(self, entity: str) -> DataFrame:
        """Read an entity's raw extracts as a stream."""
        return self.file_stream(get_raw_path(self.data_dir, entity), raw_schema(entity))

    def file_stream(self, path: str, schema: str) -> DataFrame:
        """Read a Parquet table as a stream."""
        reader = self.spark.readStream.schema(schema)
        if self._files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        # The file source requires a folder or a glob pattern. Use a glob so the path can also be a single file.
        folder, _, name = path.rpartition("/")
        return reader.parquet(f"{files.escape_glob(folder)}/{{{name}}}")


def create_batch_writer(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a writer that calls ``write_batch`` on each micro-batch. A restart may replay the last batch."""
    return stream_df.writeStream.foreachBatch(write_batch)


def create_upsert_writer(
    table: KeyedTable,
    aggregated_df: DataFrame,
    after_upsert: Callable[[], None] | None = None,
) -> DataStreamWriter:
    """Create a writer that upserts each batch's changed aggregate rows, then calls ``after_upsert`` if provided."""

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        # Upsert replayed batches instead of skipping them: the rows are identical, and the state store commits only
        # when they are consumed.
        with staged(updates_df) as staged_df:
            table.upsert(table.version() + 1, staged_df)
        if after_upsert:
            after_upsert()

    return create_batch_writer(aggregated_df, upsert_batch).outputMode("update")
