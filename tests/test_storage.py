"""Tests for scratch storage, atomic file writes and warehouse tables."""

import random
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from martwright.operators.frames import create_small_df
from martwright.storage import files, scratch
from martwright.storage.warehouse import Warehouse

SCHEMA = "key string, value int"


def content(df):
    pairs = [tuple(row) for row in df.collect()]
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(file).path.startswith(urlparse(checkpoint_dir).path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "table"
        )


def test_staged_files_are_deleted_on_context_exit(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        file = staged_df.inputFiles()[0]
        assert staged_df.count() == 3
    assert not files.exists(spark, file)


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    file = first_df.inputFiles()[0]
    second_df = checkpointer.advance(first_df.selectExpr("id + 1 AS id"))
    assert not files.exists(spark, file) and sorted(second_df.collect()) == [
        (1,),
        (2,),
        (3,),
    ]


def test_write_json_atomic_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "[odd] name" / "1.json")
    files.write_json_atomic(spark, path, {"label": "Crème"})
    with pytest.raises(FileExistsError):
        files.write_json_atomic(spark, path, {})
    (matched_path,) = files.glob_paths(spark, str(tmp_path / "[odd] name"), "*.json")
    assert files.read_json(spark, matched_path) == {"label": "Crème"}


def test_reading_incomplete_table_raises_lookup_error(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "warehouse" / "orders"))
    with pytest.raises(LookupError, match="orders has not been built"):
        Warehouse.at(spark, str(tmp_path)).table("orders")


def test_reader_sees_table_overwritten_through_another_catalog(spark, tmp_path):
    writer = Warehouse.at(spark.newSession(), str(tmp_path), "of_the_writer")
    for days in (
        [date(2026, 1, 5), date(2026, 2, 5)],
        [date(2026, 2, 6), date(2026, 3, 6)],
    ):
        writer.save(
            "counts",
            create_small_df(writer.spark, zip(days), "day date"),
            by_month_of="day",
        )
        reader = Warehouse.at(spark, str(tmp_path), "of_the_reader")
        assert sorted(row.day for row in reader.table("counts").collect()) == days
