"""Exact duplicate detection that shuffles only candidate duplicates (Sanders, Schlag and Mueller, 2013).

1. Each partition sorts short fingerprints of its texts and sends each range, Golomb-coded, to the range's owner.
2. The owner responds to each message with a bitmap of the fingerprints it received more than once.
3. The source partition flags those texts as candidates. Only candidates are shuffled and compared byte for byte.

A unique text therefore costs only a few bytes of network traffic. Responses must be routed back to their source
partition, which a join cannot do without shuffling the texts, so that step uses an RDD ``zip``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martwright.llm import golomb
from martwright.llm.exchange import Exchange
from martwright.llm.tasks import ship_library, encode_utf8
from martwright.operators.frames import create_small_df
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import materialize

FALSE_POSITIVE_RATE = 2**-10

_FINGERPRINTS_PER_PARTITION = 2_000_000
_MESSAGE_SCHEMA = "owner int, sender int, rows long, code binary"
_RESPONSE_SCHEMA = f"{_MESSAGE_SCHEMA}, bitmap binary"
_SCREENED_SCHEMA = "doc_id long, text_sha256 string, suspect binary"


def answer(messages: pa.Table) -> pa.Table:
    """Append a bitmap of duplicate fingerprints to each message received by one owner."""
    fingerprints = [golomb.decode(code) for code in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(fingerprints), return_inverse=True, return_counts=True
    )
    masks = np.split(
        counts[inverse] > 1, np.cumsum([len(values) for values in fingerprints])[:-1]
    )
    return messages.append_column(
        "bitmap", pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())
    )


def flag_duplicate_candidates(
    docs: DataFrame,
    normalise: Callable[[bytes], bytes] = bytes.lower,
    false_rate: float = FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text_sha256``, with the normalised text in ``suspect`` for candidate duplicates.

    There are no false negatives, and the false positive rate among unique texts is about ``false_rate``.
    """
    spark, num_docs = docs.sparkSession, docs.count()
    if num_docs == 0:
        return create_small_df(spark, [], _SCREENED_SCHEMA)
    ship_library(spark)
    docs_rdd = docs.select(col("doc_id").cast("long"), encode_utf8("text")).rdd
    num_senders = docs_rdd.getNumPartitions()
    num_owners = max(
        math.ceil(num_docs / _FINGERPRINTS_PER_PARTITION),
        min(num_senders, spark.sparkContext.defaultParallelism),
    )
    exchange = Exchange(
        num_owners, math.ceil(num_docs / false_rate / num_owners), normalise
    )

    messages = spark.createDataFrame(
        docs_rdd.mapPartitionsWithIndex(exchange.ask), _MESSAGE_SCHEMA
    )
    responses = messages.groupBy("owner").applyInArrow(answer, _RESPONSE_SCHEMA)
    responses_rdd = responses.repartitionById(num_senders, "sender").rdd.mapPartitions(
        exchange.deliver
    )
    return spark.createDataFrame(
        docs_rdd.zip(responses_rdd).mapPartitions(exchange.screen),
        _SCREENED_SCHEMA,
        verifySchema=False,
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[bytes], bytes] = bytes.lower,
    false_rate: float = FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Group texts whose UTF-8 bytes are equal after ``normalise`` (ASCII lowercasing by default).

    Returns each row's ``doc_id``, the largest id in its group as ``keep_id``, the ``group_size``, a ``kept`` flag
    and the ``text_sha256`` of the normalised text. ``false_rate`` affects only shuffle volume, never the result.

    Null texts are treated as empty, and texts are always compared in full. Duplicate rows all count toward the group
    size and get the same result. A row with a null id is kept only if every id in its group is null. Empty input
    returns no rows, and other columns are ignored.
    """
    flagged_df = materialize(flag_duplicate_candidates(docs, normalise, false_rate))
    candidates_df = flagged_df.filter("suspect IS NOT NULL")
    unique_df = flagged_df.filter("suspect IS NULL")
    groups_df = candidates_df.groupBy("suspect").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons_df = unique_df.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    verified_df = lookup_join(candidates_df, groups_df, "suspect").unionByName(
        singletons_df
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return verified_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )
