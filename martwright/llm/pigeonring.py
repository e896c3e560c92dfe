"""Find near-duplicate 64-bit fingerprints by Hamming distance, using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of m = d + 1 segments. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of k consecutive segments contains at most k * d / m differing bits. The starting
segment must therefore match exactly, so each fingerprint is bucketed once per segment. A candidate pair is pruned at
the first chain that exceeds its budget, and only the remaining pairs get the full Hamming distance check.

Fingerprints in a bucket differ only outside its segment, so the same argument applies to a ring of the remaining bits.
Buckets that are too large for one task are split recursively in this way, without losing any matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martwright.llm.tasks import map_batches, map_groups
from martwright.operators.frames import union_by_name
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import materialize

BUCKET_LIMIT = 1024

_FINGERPRINT_BITS = 64
_MAX_DISTANCE = 9

# ``path`` has one digit per ring: its starting segment. ``key`` is the fingerprint masked to those segments.
_ENTRY_SCHEMA = "path string, key long, fingerprint long"
_BUCKET_KEY = ["path", "key"]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return (``source``, ``target``) edges that connect near duplicates among distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would. Each bucket emits at most
    one edge per member, which avoids quadratic output for dense clusters.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {_MAX_DISTANCE}, not {max_distance}"
        )
    if bucket_limit < 2**max_distance:
        raise ValueError(f"buckets cannot be split below {2**max_distance} members")
    assign_buckets = partial(_assign_initial_buckets, max_distance=max_distance)
    pending = fingerprints.select(lit("").alias("path"), "fingerprint")
    small_buckets = []
    while True:
        entries = materialize(map_batches(pending, assign_buckets, _ENTRY_SCHEMA))
        oversized_buckets = materialize(
            entries.groupBy(*_BUCKET_KEY)
            .count()
            .filter(col("count") > bucket_limit)
            .drop("count")
        )
        small_buckets.append(
            lookup_join(entries, oversized_buckets, _BUCKET_KEY, "left_anti")
        )
        if oversized_buckets.isEmpty():
            break
        pending = lookup_join(
            entries, oversized_buckets, _BUCKET_KEY, "left_semi"
        ).drop("key")
    return map_groups(
        union_by_name(small_buckets),
        _BUCKET_KEY,
        partial(_find_bucket_edges, max_distance=max_distance),
        "source long, target long",
    )


@lru_cache(maxsize=2**16)
def chains(path: str, max_distance: int) -> tuple[int, tuple[int, ...]]:
    """Return the bucket key mask for a path and the masks of its last ring's chains of 1, 2, ... segments."""
    fixed_mask = chains(path[:-1], max_distance)[0] if path[:-1] else 0
    free_bits = [bit for bit in range(_FINGERPRINT_BITS) if not fixed_mask >> bit & 1]
    ring = [
        sum(1 << int(bit) for bit in bits)
        for bits in np.array_split(free_bits, max_distance + 1)
    ]
    start = int(path[-1])
    rotated = ring[start:] + ring[:start]
    return fixed_mask | rotated[0], tuple(
        sum(rotated[:length]) for length in range(1, len(ring) + 1)
    )


def find_pairs_within_budgets(
    differences: np.ndarray, path: str, max_distance: int
) -> np.ndarray:
    """Return the indices of a bucket's pairwise XORs that are within budget for every chain shorter than the ring."""
    masks = chains(path, max_distance)[1]
    candidates = np.arange(len(differences))
    for length in range(2, len(masks)):
        budget = length * max_distance // len(masks)
        candidates = candidates[
            np.bitwise_count(differences[candidates] & np.uint64(masks[length - 1]))
            <= budget
        ]
    return candidates


def _group_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    paths = batch["path"].dictionary_encode()
    path_indices = paths.indices.to_numpy()
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    for path_index, path in enumerate(paths.dictionary.to_pylist()):
        yield path, fingerprints[path_indices == path_index]


def _assign_initial_buckets(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[tuple]:
    for path, fingerprints in _group_by_path(batch):
        for start in range(max_distance + 1):
            keys = fingerprints & np.uint64(chains(f"{path}{start}", max_distance)[0])
            yield pa.repeat(f"{path}{start}", len(keys)), keys.view(
                np.int64
            ), fingerprints.view(np.int64)


def _find_bucket_edges(batch: pa.RecordBatch, max_distance: int) -> Iterator[tuple]:
    """Find edges in all buckets of a batch at once, comparing rows that are ``offset`` apart within a bucket."""
    for path, fingerprints in _group_by_path(batch):
        keys = fingerprints & np.uint64(chains(path, max_distance)[0])
        rows = np.arange(len(keys))
        bucket_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        remaining_in_bucket = bucket_ends[bucket_ends.searchsorted(rows)] - rows
        roots, active = rows.copy(), rows
        for offset in range(1, remaining_in_bucket.max() + 1):
            active = active[remaining_in_bucket[active] >= offset]
            differences = fingerprints[active] ^ fingerprints[active + offset]
            candidates = find_pairs_within_budgets(differences, path, max_distance)
            matches = active[
                candidates[np.bitwise_count(differences[candidates]) <= max_distance]
            ]
            roots = _union_components(roots, matches, matches + offset)
        is_non_root = roots != rows
        yield fingerprints[is_non_root].view(np.int64), fingerprints[
            roots[is_non_root]
        ].view(np.int64)


def _union_components(
    roots: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[sources], roots[targets]),
            np.minimum(roots[sources], roots[targets]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
