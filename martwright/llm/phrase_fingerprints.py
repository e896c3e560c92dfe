"""Compression-based text similarity using Lempel-Ziv Jaccard fingerprints (Raff and Nicholas, 2017).

Each text is parsed into its set of Lempel-Ziv phrases. Its fingerprint is the bottom-k MinHash signature of that set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh32_intdigest

from martwright.llm.tasks import map_columns, decode_strings

# The standard error of a similarity estimate is at most 0.5 / sqrt(size).
SIGNATURE_SIZE = 256


def extract_lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary of a text by scanning left to right and adding the shortest unseen phrase."""
    dictionary: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def signature(text: str, size: int = SIGNATURE_SIZE) -> str:
    """Return the ``size`` smallest distinct 32-bit phrase hashes in ascending order, as eight hex digits each."""
    dictionary = extract_lz78_phrases(text)
    hashes = np.sort(
        np.fromiter(
            map(xxh32_intdigest, map(str.encode, dictionary)), np.int64, len(dictionary)
        )
    )
    return hashes[np.diff(hashes, prepend=-1) > 0][:size].astype(">u4").tobytes().hex()


def similarity(left: str, right: str, size: int = SIGNATURE_SIZE) -> float:
    """Estimate the Jaccard similarity of two phrase sets from signatures of the given ``size``.

    The smallest hashes across both signatures are a uniform sample of the union, and the estimate is the fraction of
    that sample present in both. It is exact for up to ``size`` phrases in total. Returns 1 if both are empty.
    """
    _, counts = np.unique(
        np.frombuffer(bytes.fromhex(left + right), ">u4").astype(np.uint32),
        return_counts=True,
    )
    return (
        np.count_nonzero(counts[:size] > 1) / min(len(counts), size)
        if len(counts)
        else 1.0
    )


def fingerprint_texts(
    docs: DataFrame,
    against: Sequence[str] = (),
    size: int = SIGNATURE_SIZE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the ``fingerprint`` of the full ``text`` for each row, without a shuffle.

    For each text column X in ``against``, also add ``X_fingerprint`` and its similarity to ``text`` as ``near_X``.
    Identical texts have identical fingerprints, and null or empty texts have an empty one. Duplicate rows are
    preserved, empty input returns no rows, and output columns replace ``keep`` columns of the same name.
    """

    def compute_fingerprints(*columns: pa.Array) -> Iterator[list]:
        cached_signature = cache(partial(signature, size=size))
        text_signatures, *comparison_signatures = (
            list(map(cached_signature, decode_strings(texts))) for texts in columns
        )
        yield text_signatures
        for signatures in comparison_signatures:
            yield signatures
            yield list(map(partial(similarity, size=size), text_signatures, signatures))

    comparison_fields = "".join(
        f", `{name}_fingerprint` string, `near_{name}` double" for name in against
    )
    return map_columns(
        docs,
        ["text", *against],
        compute_fingerprints,
        f"fingerprint string{comparison_fields}",
        keep,
    )


def compare_fingerprints(
    pairs: DataFrame, left: str, right: str, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add or replace a ``similarity`` column comparing two fingerprint columns. Nulls are treated as empty."""

    def compute_similarities(
        left_signatures: pa.Array, right_signatures: pa.Array
    ) -> Iterator[list]:
        yield list(
            map(
                partial(similarity, size=size),
                decode_strings(left_signatures),
                decode_strings(right_signatures),
            )
        )

    return map_columns(
        pairs, [left, right], compute_similarities, "similarity double", pairs.columns
    )
