"""Sender-side partition logic for the fingerprint exchange in ``exact_dedup``.

RDD operations run in separate Python workers. This module avoids importing Arrow to keep their memory usage low.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import Row

from martwright.llm import golomb


@dataclass(frozen=True)
class Exchange:
    """Sender-side exchange steps. Fingerprints are partitioned into ``owners`` ranges of ``span`` values each."""

    owners: int
    span: int
    normalise: Callable[[bytes], bytes]

    def ask(self, sender: int, rows: Iterable[Row]) -> Iterator[tuple]:
        """Yield a partition's requests by owner, sending each fingerprint at most twice regardless of its count."""
        digests = (
            hashlib.sha256(self.normalise(bytes(data))).digest() for _, data in rows
        )
        fingerprints, counts = np.unique(
            np.fromiter(map(self._fingerprint, digests), np.int64), return_counts=True
        )
        owners, values = np.divmod(
            np.repeat(fingerprints, np.minimum(counts, 2)), self.span
        )
        unique_owners, start_indices = np.unique(owners, return_index=True)
        row_count = int(counts.sum())
        for owner, owner_values in zip(
            unique_owners.tolist(), np.split(values, start_indices[1:])
        ):
            yield owner, sender, row_count, golomb.encode(owner_values)

    def deliver(self, responses: Iterable[Row]) -> Iterator[dict[int, bool] | None]:
        """Yield all duplicate-candidate flags, then pad with None to the sender's row count, as ``zip`` requires."""
        candidate_flags, row_count = {}, 0
        for response in responses:
            fingerprints = golomb.decode(response.code) + response.owner * self.span
            flags = np.unpackbits(np.frombuffer(response.bitmap, np.uint8)).astype(bool)
            candidate_flags.update(zip(fingerprints.tolist(), flags.tolist()))
            row_count = response.rows
        if row_count:
            yield candidate_flags
            yield from repeat(None, row_count - 1)

    def screen(
        self, rows: Iterable[tuple[Row, dict[int, bool] | None]]
    ) -> Iterator[tuple]:
        """Yield each row's id and digest, including the normalised text only for duplicate candidates."""
        candidate_flags: dict[int, bool] = {}
        for (doc_id, data), received_flags in rows:
            candidate_flags = received_flags or candidate_flags
            text = self.normalise(bytes(data))
            digest = hashlib.sha256(text).digest()
            is_candidate = candidate_flags.get(self._fingerprint(digest))
            if is_candidate is None:
                raise RuntimeError(
                    "a partition held other rows when it was read again; store the documents first"
                )
            yield doc_id, digest.hex(), text if is_candidate else None

    def _fingerprint(self, digest: bytes) -> int:
        return int.from_bytes(digest[:12], "big") % (self.owners * self.span)
