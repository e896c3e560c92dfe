"""Keys and draws derived from a row's own values, so they are the same in every run and on every executor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    get,
    hll_sketch_agg,
    left,
    length,
    lit,
    md5,
    pmod,
    sha2,
    substring,
    when,
    xxhash64,
)

_UNIFORM_RESOLUTION = 2**53
_HLL_LG_CONFIG_K = 14


def order_line_key() -> Column:
    """The MD5 of ``order_id|sku|quantity|unit_price``, with the price written like 12.0, 12.3 or 12.35."""
    bar = lit("|")
    in_cents = col("unit_price").cast("string")
    price = when(
        in_cents.endswith("0"), left(in_cents, length(in_cents) - 1)
    ).otherwise(in_cents)
    return md5(
        concat("order_id", bar, "sku", bar, col("quantity").cast("string"), bar, price)
    )


def stable_hash(text: Column | str) -> Column:
    """The first eight hex digits of a text's SHA-256 as an unsigned integer, which any other tool can reproduce."""
    return conv(substring(sha2(text, 256), 1, 8), 16, 10).cast("long")


def pick_by_modulo(choices: Sequence, number: Column) -> Column:
    """One of ``choices``, selected by ``number`` modulo their count."""
    return get(lit(list(choices)), pmod(number, lit(len(choices))).cast("int"))


def seeded_hash(columns: Sequence[str], seed: int, purpose: str) -> Column:
    """A hash of the columns. Hashes with different seeds or purposes are independent of each other."""
    return xxhash64(lit(seed).cast("long"), lit(purpose), *columns)


def seeded_uniform(columns: Sequence[str], seed: int, purpose: str) -> Column:
    """A uniform number in [0, 1) that, unlike ``rand``, does not depend on partitioning or task retries."""
    return (
        pmod(seeded_hash(columns, seed, purpose), lit(_UNIFORM_RESOLUTION))
        / _UNIFORM_RESOLUTION
    )


def distinct_sketch(value: Column) -> Column:
    """An aggregate: the HyperLogLog sketch of the non-null values, of at most 16 KB and with a standard error of 0.8%.

    Values go in as hashes, because the sketch would skip empty text.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_LG_CONFIG_K)
