"""Shared helpers for document tables, which have at least ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, max_by, struct, to_json, xxhash64

from martwright.sources.tables import get_table_path
from martwright.storage.scratch import materialize

_NUM_FOLDS = 4
_HELD_OUT_FOLD = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the fixed 25% holdout set excluded from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(_HELD_OUT_FOLD)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for steps that use it as a unique key.

    Drops rows with a null id and, among rows sharing an id, keeps the one whose text sorts last. If the ids are
    already unique and non-null, returns the input unchanged after a single scan of that column.
    """
    if docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").isEmpty():
        return docs
    valid_df = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", "text", struct("*").alias("row")
    )
    selected_row = max_by("row", struct("text", xxhash64(to_json("row"))))
    return materialize(
        valid_df.groupBy("doc_id").agg(selected_row.alias("row")).select("row.*")
    )
