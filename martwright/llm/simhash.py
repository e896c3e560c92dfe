"""Group near duplicates by SimHash (Charikar, 2002): similar texts get fingerprints with a small Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from martwright.llm.pigeonring import BUCKET_LIMIT, find_near_duplicate_edges
from martwright.llm.tasks import map_batches, encode_utf8
from martwright.operators.graph import connected_components
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed integer, by bitwise majority vote over its shingles' XXH64 hashes.

    Tied bits are unset. Words are split on ASCII whitespace, with ASCII letters lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words hashes to zero.
    """
    words = data.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return the ``doc_id``, full-text ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the smallest id reachable through fingerprints at most ``max_distance`` bits apart.
    Fingerprints are deduplicated first, so exact duplicates add no search cost. ``bucket_limit`` does not affect the
    result.

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows are preserved. Rows with
    a null id are included, and ``component_id`` is null only if every id in the group is null. Empty input returns no
    rows, and other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def compute_fingerprints(batch: pa.RecordBatch) -> Iterator[tuple]:
        yield batch["doc_id"], [
            simhash(data, shingle_words) for data in batch["data"].to_pylist()
        ]

    texts = docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("data"))
    doc_fingerprints = materialize(
        map_batches(texts, compute_fingerprints, "doc_id long, fingerprint long")
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = materialize(
        find_near_duplicate_edges(
            distinct_fingerprints, max_distance, bucket_limit
        ).distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    nodes = materialize(distinct_fingerprints.join(components, "fingerprint", "left"))

    connected_nodes = nodes.filter(col("component").isNotNull())
    component_ids = connected_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    isolated_nodes = nodes.filter(col("component").isNull()).withColumn(
        "component_id", col("first_id")
    )
    component_lookup = (
        lookup_join(connected_nodes, component_ids, "component")
        .unionByName(isolated_nodes)
        .select("fingerprint", "component_id")
    )
    return lookup_join(doc_fingerprints, component_lookup, "fingerprint")
