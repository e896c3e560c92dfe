"""Intermediate tables, stored in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martwright.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique scratch folder that is deleted on application exit."""
    path = files.join(
        _get_scratch_root(spark), f"martwright-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the context exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        _remove_scratch_folder(spark, folder)


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders this module created with ``create_scratch_folder``."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def _store(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    path = files.join(folder, "rows")
    rows.write.partitionBy(*partition_by).options(**files.PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, to avoid recomputation or truncate its lineage.

    Parquet is used instead of ``checkpoint`` because it supports column pruning and gives the planner accurate size
    statistics.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession, "table"), partition_by)


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit so long-running streams do not leak storage."""
    with temporary_folder(rows.sparkSession, "batch") as folder:
        yield _store(rows, folder, partition_by)


class IterationCheckpointer:
    """Checkpoints the state of each loop iteration, keeping at most two checkpoints on disk at a time."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state and delete the previous checkpoint, which must no longer be read."""
        folder = create_scratch_folder(rows.sparkSession, "state")
        checkpoint_df = _store(rows, folder)
        if self._folder:
            _remove_scratch_folder(rows.sparkSession, self._folder)
        self._folder = folder
        return checkpoint_df
