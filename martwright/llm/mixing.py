"""Interleave sources so that every prefix of the stream matches their target weights to within one block.

Each source's documents are shuffled and split into fixed-size character blocks, and ``pfair`` assigns each block a
slot. Planning shuffles only ids and lengths, never the text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from martwright.llm.pfair import Rates, build_schedule
from martwright.operators.frames import create_small_df
from martwright.operators.ranking import with_running_total
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import materialize

BLOCK_CHARS = 2048

# Limits the size of the sources table, the only table that is broadcast.
MAX_SOURCES = 10_000

# Optional plan metadata columns that ``order_by_mix_plan`` adds to each document.
PLACEMENT_COLUMNS = ("mix_position", "mix_uses")

Source = str | None


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    slots: int | None = None,
    block_chars: int = BLOCK_CHARS,
    seed: int = 0,
) -> DataFrame:
    """Plan a stream of ``slots`` blocks, allocated to each ``source`` in proportion to ``weights``.

    An exhausted source restarts in a new epoch, and a source without a weight is not scheduled. With only ``weights``,
    the stream ends before the first repeat. With only ``slots``, they are distributed by ``allocate_even_quotas``. With
    neither, sources are weighted equally and the stream runs until every block is scheduled, so each source fills as
    many slots as the largest.

    Returns one row per occurrence of each document segment: its zero-based ``start`` and ``length`` in the text, its
    ``epoch``, its block's ``slot``, ``release`` and ``deadline``, its ``block_offset``, and the source's ``weight``.
    An unscheduled segment has a single row with a null slot. A source's last block may be partial.

    Long texts span multiple blocks, and null or empty texts count as one character. Null is treated as a regular
    source. Duplicate rows and rows with a null id are each scheduled. Deadline ties are broken by source name. Empty
    input returns no rows, and other columns are ignored.
    """
    if block_chars < 1 or slots is not None and slots < 0:
        raise ValueError("block_chars must be positive, and slots must not be negative")
    doc_sizes = materialize(
        docs.select(
            "doc_id", col("source").cast("string"), _text_length("text").alias("size")
        )
    )
    block_counts = _count_blocks_by_source(doc_sizes, block_chars)
    if weights is None and slots is None:
        weights, slots = dict.fromkeys(block_counts, 1), len(block_counts) * max(
            block_counts.values(), default=0
        )
    elif weights is None:
        weights = allocate_even_quotas(block_counts, max(slots, 1))
    elif block_counts and (
        missing := [
            source
            for source, weight in weights.items()
            if weight and source not in block_counts
        ]
    ):
        raise ValueError(f"these sources have a weight but no documents: {missing}")

    spark = docs.sparkSession
    rates = Rates(
        to_integer_weights([weights.get(source, 0) for source in block_counts])
    )
    horizon = (
        _first_repeat_deadline(rates, list(block_counts.values()))
        if slots is None
        else slots
    )
    source_rows = [
        (
            source,
            source_id,
            count,
            rates.parts[source_id] / rates.total,
            rates.released_before(source_id, horizon),
        )
        for source_id, (source, count) in enumerate(block_counts.items())
    ]
    sources = create_small_df(
        spark,
        source_rows,
        "name string, number int, blocks long, weight double, released long",
    )
    schedule = materialize(build_schedule(spark, rates, horizon))
    if slots is None:
        schedule = _truncate_at_first_repeat(schedule, sources)
    return _with_slots(
        _split_into_blocks(doc_sizes, sources, block_chars, seed), sources, schedule
    )


def order_by_mix_plan(
    docs: DataFrame, plan: DataFrame, with_placement: bool = False
) -> DataFrame:
    """Return each document scheduled by a ``mix_sources`` plan once, in full, ordered by first occurrence.

    Slots that repeat a block add no text, so rows are partitioned by cumulative character offset. A global sort would
    recompute the text join just to sample range boundaries, and would balance partitions by row count instead.

    Row order is not preserved in storage, so ``with_placement`` adds or overwrites two columns: ``mix_position``, a
    sort key that restores this order, and ``mix_uses``, the number of times the text occurs in the stream. The latter
    is fractional if the stream ends partway through the text.

    Ids must be unique, and rows with a null id are dropped. All columns pass through unchanged, and an empty plan
    returns no rows.
    """
    is_first_epoch = col("epoch") == 0
    filtered_plan = plan.filter(
        col("slot").isNotNull() if with_placement else is_first_epoch
    )
    segments = materialize(
        filtered_plan.select(
            "doc_id", "epoch", "slot", "block_offset", "start", "length"
        )
    )
    first_epoch = segments.filter(is_first_epoch)
    doc_starts = with_running_total(
        first_epoch, ["epoch"], ["slot", "block_offset"], "length"
    ).filter(col("start") == 0)
    start_offset = (col("running_total") - col("length")).alias("begins")
    offsets = doc_starts.select("doc_id", start_offset)
    if with_placement:
        offsets = offsets.join(
            segments.groupBy("doc_id")
            .agg(F.sum("length").alias("chars_used"))
            .hint("merge"),
            "doc_id",
        )
    offsets = materialize(offsets)
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_chars = (
        first_epoch.agg(F.sum("length")).first()[0] or 0
    ) // num_partitions + 1
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        offsets.hint("shuffle_hash"), "doc_id"
    )
    partitioned = joined.repartitionById(
        num_partitions, _integer_divide(col("begins"), partition_chars).cast("int")
    )
    ordered = partitioned.sortWithinPartitions("begins")
    if with_placement:
        position_col, uses_col = PLACEMENT_COLUMNS
        row = (
            col("row")
            .withField(position_col, col("begins"))
            .withField(uses_col, col("chars_used") / _text_length("row.text"))
        )
        ordered = ordered.withColumn("row", row)
    return ordered.select("row.*")


def allocate_even_quotas(
    available: Mapping[Source, int], budget: int
) -> dict[Source, int]:
    """Allocate a budget as evenly as possible, capping each source at its available amount (Chung et al., 2023)."""
    quotas: dict[Source, int] = {}
    for source in sorted(available, key=available.__getitem__):
        quotas[source] = min(
            available[source], budget // (len(available) - len(quotas))
        )
        budget -= quotas[source]
    return quotas


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers exactly proportional to the decimal representations of the weights."""
    if weights and not (
        all(0 <= weight < math.inf for weight in weights) and any(weights)
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    proportions = [weight / total for weight in exact_weights]
    denominator = math.lcm(*(proportion.denominator for proportion in proportions))
    return [int(proportion * denominator) for proportion in proportions]


def _first_repeat_deadline(rates: Rates, block_counts: Sequence[int]) -> int:
    """Return the earliest deadline of any source's first repeated block."""
    return min(
        (
            rates.block(source_id, block_counts[source_id]).deadline
            for source_id in rates.used
        ),
        default=0,
    )


def _truncate_at_first_repeat(schedule: DataFrame, sources: DataFrame) -> DataFrame:
    repeats = schedule.join(broadcast(sources), "number").filter(
        col("turn") == col("blocks")
    )
    return schedule.filter(col("slot") < (repeats.agg(F.min("slot")).first()[0] or 0))


def _text_length(text_col: str) -> Column:
    return greatest(length(text_col), lit(1)).cast("long")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _count_blocks_by_source(
    doc_sizes: DataFrame, block_chars: int
) -> dict[Source, int]:
    totals = doc_sizes.groupBy("source").agg(
        _integer_divide(F.sum("size") + block_chars - 1, block_chars)
    )
    block_counts = dict(totals.orderBy("source").limit(MAX_SOURCES + 1).collect())
    if len(block_counts) > MAX_SOURCES:
        raise ValueError(
            f"source has more than {MAX_SOURCES} different values; group them first"
        )
    return block_counts


def _split_into_blocks(
    doc_sizes: DataFrame, sources: DataFrame, block_chars: int, seed: int
) -> DataFrame:
    """Split each source's concatenated documents into blocks. Range partitioning spreads large sources across tasks."""
    joined = doc_sizes.join(
        broadcast(sources.select("name", "number")),
        col("source").eqNullSafe(col("name")),
    )
    hashed = joined.select(
        "number", xxhash64("doc_id", lit(seed)).alias("lot"), "doc_id", "size"
    )
    offsets = with_running_total(hashed, ["number"], ["lot", "doc_id", "size"], "size")
    doc_start = col("running_total") - col("size")
    doc_end = col("running_total")
    block = col("block")
    segment_start = greatest(doc_start, block * block_chars)
    segment_end = least(doc_end, (block + 1) * block_chars)
    spanned_blocks = sequence(
        _integer_divide(doc_start, block_chars),
        _integer_divide(doc_end - 1, block_chars),
    )
    return offsets.withColumn("block", explode(spanned_blocks)).select(
        "doc_id",
        "number",
        "block",
        (segment_start - doc_start).alias("start"),
        (segment_end - segment_start).alias("length"),
        (segment_start % block_chars).alias("block_offset"),
    )


def _with_slots(
    segments: DataFrame, sources: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Join segments to the schedule for each release of their block. A source's last release may remain unscheduled."""
    block = col("block")
    is_scheduled = col("slot").isNotNull()
    turns = sequence(block, greatest(col("released") - 1, block), "blocks")
    return (
        segments.join(broadcast(sources), "number")
        .withColumn("turn", explode(turns))
        .join(schedule.hint("merge"), ["number", "turn"], "left")
        .filter(is_scheduled | (col("turn") == block))
        .select(
            "doc_id",
            col("name").alias("source"),
            "weight",
            "start",
            "length",
            when(is_scheduled, _integer_divide(col("turn"), col("blocks"))).alias(
                "epoch"
            ),
            "slot",
            "release",
            "deadline",
            "block_offset",
        )
    )
