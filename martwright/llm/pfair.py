"""Compute an earliest-deadline-first schedule of Pfair blocks (Baruah et al., 1996) in parallel.

For a source with weight w, block j (zero-based) is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Each slot is assigned the released block with the earliest deadline. No deadline is missed, so after
any t slots a source's block count differs from w * t by less than one.

The algorithm looks sequential, but a chunk of slots depends only on which blocks are pending when it starts:

1. The backlog, the number of pending blocks at a slot, can be computed from the weights alone.
2. Only a source's latest block can be pending. Its slack (the ``room`` column) is the minimum backlog since its
   release, computed as a running minimum over the chunks since then.
3. At most k blocks with a slack of k or less can still be pending. Subject to that constraint, the pending blocks are
   those with the latest deadlines.

Each chunk can therefore be scheduled independently, and the combined result is identical to the sequential schedule.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from martwright.llm.tasks import map_batches
from martwright.session import get_shuffle_partitions

SLOTS_PER_CHUNK = 2**16

_SLACK_SCHEMA = "stretch long, number int, turn long, room int"
_SCHEDULE_SCHEMA = "slot long, deadline long, number int, turn long, release long"


class Block(NamedTuple):
    """A block identified by source id (``number``) and per-source sequence number (``turn``), ordered by deadline."""

    deadline: int
    number: int
    turn: int
    release: int


class Rates:
    """Integer weights (``parts``) indexed by source id. Python integers keep the arithmetic exact at any size."""

    def __init__(self, weights: Sequence[int]) -> None:
        self.parts = list(weights)
        self.total = sum(weights)
        self.used = [source_id for source_id, weight in enumerate(weights) if weight]

    def block(self, source_id: int, turn: int) -> Block:
        """Return a source's block at ``turn``, with its release and deadline. The source's weight must be non-zero."""
        weight = self.parts[source_id]
        return Block(
            -(-(turn + 1) * self.total // weight),
            source_id,
            turn,
            turn * self.total // weight,
        )

    def released_before(self, source_id: int, slot: int) -> int:
        """Return the number of blocks a source releases before ``slot``."""
        return -(-slot * self.parts[source_id] // self.total)

    def released_in(self, slots: range) -> Iterator[Block]:
        """Yield the blocks released by all sources within ``slots``."""
        for source_id in self.used:
            for turn in range(
                self.released_before(source_id, slots.start),
                self.released_before(source_id, slots.stop),
            ):
                yield self.block(source_id, turn)


def build_schedule(
    spark: SparkSession,
    rates: Rates,
    num_slots: int,
    stretch_slots: int = SLOTS_PER_CHUNK,
) -> DataFrame:
    """Return one row per ``slot`` below ``num_slots`` with its ``Block`` fields, or no rows if all weights are zero.

    Deadline ties go to the lowest source id. The chunk size, ``stretch_slots``, limits memory usage per task and does
    not affect the result.
    """

    def get_chunk_slots(index: int) -> range:
        return range(index * stretch_slots, min((index + 1) * stretch_slots, num_slots))

    def compute_previous_chunk_slack(
        batch: pa.RecordBatch,
    ) -> Iterator[Iterator[tuple]]:
        for index in batch["id"].to_pylist():
            yield zip(
                *(
                    (index, *latest)
                    for latest in compute_chunk_slack(rates, get_chunk_slots(index - 1))
                )
            )

    def schedule_chunks(batch: pa.RecordBatch) -> Iterator[Iterator[tuple]]:
        for index, *latest in zip(*batch.to_pydict().values()):
            yield zip(
                *earliest_deadline_first(
                    rates,
                    get_chunk_slots(index),
                    get_pending_blocks(rates, zip(*latest)),
                )
            )

    num_chunks = -(-num_slots // stretch_slots) if rates.used else 0
    # Chunks hold little data but are compute-heavy, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = max(min(num_chunks, get_shuffle_partitions(spark)), 1)
    slack = map_batches(
        spark.range(num_chunks, numPartitions=num_partitions),
        compute_previous_chunk_slack,
        _SLACK_SCHEMA,
    )
    slack = slack.withColumn(
        "room",
        F.min("room").over(Window.partitionBy("number", "turn").orderBy("stretch")),
    )
    latest = collect_list(struct("number", "turn", "room")).alias("latest")
    chunk_states = (
        slack.repartition(num_partitions, "stretch").groupBy("stretch").agg(latest)
    )
    return map_batches(
        chunk_states.select("stretch", "latest.number", "latest.turn", "latest.room"),
        schedule_chunks,
        _SCHEDULE_SCHEMA,
    )


def compute_chunk_slack(rates: Rates, slots: range) -> Iterator[tuple[int, int, int]]:
    """Yield (source id, turn, slack within the chunk) for each source's latest block at the end of a chunk.

    The formulas also hold for the chunk before slot 0, at the end of which every block has zero slack.
    """
    releases = np.fromiter(
        (block.release - slots.start for block in rates.released_in(slots)), np.int64
    )
    initial_backlog = (
        sum(rates.released_before(source_id, slots.start) for source_id in rates.used)
        - slots.start
    )
    backlog = (
        initial_backlog + (np.bincount(releases, minlength=len(slots)) - 1).cumsum()
    )
    suffix_min = np.minimum.accumulate(backlog[::-1])[::-1]
    for source_id in rates.used:
        latest = rates.block(
            source_id, rates.released_before(source_id, slots.stop) - 1
        )
        yield source_id, latest.turn, int(
            suffix_min[max(latest.release - slots.start, 0)]
        )


def get_pending_blocks(
    rates: Rates, latest: Iterable[tuple[int, int, int]]
) -> list[Block]:
    """Return the blocks not yet scheduled, given each source's latest block as (source id, turn, slack)."""
    candidates = sorted(
        ((rates.block(source_id, turn), slack) for source_id, turn, slack in latest),
        reverse=True,
    )
    free_positions = list(range(1, len(candidates) + 1))
    pending = []
    for block, slack in candidates:
        if num_eligible := bisect_right(free_positions, slack):
            del free_positions[num_eligible - 1]
            pending.append(block)
    return pending


def earliest_deadline_first(
    rates: Rates, slots: range, pending: Iterable[Block] = ()
) -> Iterator[tuple[int, ...]]:
    """Yield each slot in a chunk with its assigned block's fields, given the blocks ``pending`` at the start."""
    ready = sorted(pending)
    unreleased = sorted(
        rates.released_in(slots), key=lambda block: block.release, reverse=True
    )
    for slot in slots:
        while unreleased and unreleased[-1].release == slot:
            heapq.heappush(ready, unreleased.pop())
        yield slot, *heapq.heappop(ready)
