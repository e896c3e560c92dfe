"""Bloom filter pruning to avoid shuffling non-matching rows when the join keys are too many to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from martwright.storage.scratch import materialize

# Caps the row count of the broadcast filter table (two longs per row), regardless of the number of keys.
MAX_WORDS = 2**21

# Hashes do not compress, so every bit adds shuffle volume. At this width, about 0.1% of a billion keys collide.
_HASH_BITS = 40


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, num_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches against ``keys_df``.

    Uses a blocked Bloom filter in which each key sets two bits in one of ``num_words`` 64-bit words. Matching is
    null-safe. The first DataFrame contains every match plus false positives, so it still needs an exact join. The
    default false positive rate is about 2% at ten million keys and grows with the key count.
    """
    word_index, mask = _get_bloom_word_and_mask(
        [col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns],
        num_words,
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _get_bloom_word_and_mask(
        [col(name) for name in keys_df.columns], num_words
    )
    probed_df = df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    may_match = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    return probed_df.filter(may_match).drop(*bloom_df.columns), probed_df.filter(
        ~may_match
    ).drop(*bloom_df.columns)


def split_duplicate_candidates(
    df: DataFrame, key_cols: Sequence[str], more_than: int = 1, count_now: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key count may exceed ``more_than`` and rows whose key count does not.

    Only truncated key hashes are shuffled, one per task and key. Rows with the same key stay together. As with
    ``split_by_bloom_filter``, the first DataFrame may contain false positives and still needs an exact count. ``df``
    must be deterministic, since it is scanned once for the hashes and once per output used. Set ``count_now`` to
    materialize the duplicate hashes eagerly instead of recomputing them for every action on the outputs.
    """
    hashed_df = df.withColumn(
        "_hash", shiftrightunsigned(xxhash64(*key_cols), 64 - _HASH_BITS)
    )
    duplicate_hashes_df = (
        hashed_df.groupBy("_hash")
        .count()
        .filter(col("count") > more_than)
        .select("_hash")
    )
    candidates_df, non_candidates_df = split_by_bloom_filter(
        hashed_df,
        materialize(duplicate_hashes_df) if count_now else duplicate_hashes_df,
        MAX_WORDS // 2,
    )
    return candidates_df.drop("_hash"), non_candidates_df.drop("_hash")


def _get_bloom_word_and_mask(
    key_cols: Sequence[Column], num_words: int
) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and its two-bit mask within that word."""
    key_hash = xxhash64(*key_cols)
    one = lit(1).cast("long")
    bit_positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (52, 58)
    )
    first_mask, second_mask = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    return pmod(key_hash, lit(num_words)), first_mask.bitwiseOR(second_mask)
