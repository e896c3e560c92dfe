"""Deterministic deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Keep the greatest row per key, ordered by ``order_by`` and then by all other columns, with nulls lowest.

    Unlike ``dropDuplicates``, the result does not depend on row order. Using an aggregate instead of a window
    reduces duplicates to one row per key per task before the shuffle, and also supports streaming. ``measures``
    are additional aggregates over all rows of a key, appended as columns.
    """
    sort_columns = [
        *order_by,
        *(name for name in rows.columns if name not in key and name not in order_by),
    ]
    deduplicated = rows.groupBy(*key).agg(
        F.max(struct(*sort_columns)).alias("_winner"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return deduplicated.select(
        *(name if name in key else f"_winner.{name}" for name in rows.columns),
        *measures,
    )
