"""Skew-tolerant joins that split hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lead,
    least,
    row_number,
    sequence,
    unix_seconds,
    when,
    xxhash64,
)

from martwright.operators.frames import aggregate_as_scalar

_SECONDS_PER_DAY = 86400


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    in_key_order: bool = False,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup_df`` with few rows per key.

    Spark broadcasts the lookup table only if its measured size is small. Otherwise adaptive query execution splits
    skewed partitions across tasks, but only if both sides come directly from a shuffle and no downstream step relies on
    the join's partitioning. Deduplicating on the join key just before the join breaks the first condition, and a following
    ``groupBy`` on the key breaks the second; either silently puts the hot key into one task. Joining on both the key
    and its hash matches the same rows and satisfies both conditions. The hash appears only in the join condition,
    so it does not increase shuffle size.

    ``how`` is one of inner, left, left_semi and left_anti. Do not chain two lookups on the same key: the second
    would rely on the partitioning of the first.

    By default a sort-merge join sorts by the hash, which is fastest. With ``in_key_order`` it sorts by the key, which
    clusters similar keys and improves compression in a subsequent shuffle or file write.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    for name in join_keys:
        if df_types[name] != lookup_types[name]:
            raise TypeError(
                f"{name} is {df_types[name]} in the rows but {lookup_types[name]} in the table"
            )
    key_aliases = {name: f"_table_{name}" for name in join_keys}
    hash_condition = xxhash64(*key_aliases) == xxhash64(*key_aliases.values())
    key_conditions = (col(name) == col(alias) for name, alias in key_aliases.items())
    join_conditions = (
        [*key_conditions, hash_condition]
        if in_key_order
        else [hash_condition, *key_conditions]
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    on: str,
    at: str,
    starts: str,
    period_days: int = 32,
) -> DataFrame:
    """Join each row to the version of its key that was valid at the row's ``at`` timestamp.

    ``versions`` is a materialized table with one row per key and start time; the first version also matches earlier rows.
    Versions are exploded into the periods they overlap and joined on key and period, so each row is compared only
    with its key's few versions in that period, and the rows of a hot key are never all sorted together.
    The exploded table is never broadcast: Spark would estimate its size from ``versions``, which is many times smaller.
    """

    def to_period(ts_column: str) -> Column:
        return floor(unix_seconds(ts_column) / (period_days * _SECONDS_PER_DAY))

    min_period = aggregate_as_scalar(versions, F.min(to_period(starts)))
    max_period = aggregate_as_scalar(versions, F.max(to_period(starts)))
    window = Window.partitionBy(on).orderBy(starts)
    validity_intervals = versions.withColumns(
        {
            "_from": when(row_number().over(window) > 1, col(starts)),
            "_until": lead(starts).over(window),
        }
    )
    periods = sequence(
        coalesce(to_period("_from"), min_period),
        coalesce(to_period("_until"), max_period),
    )
    binned_versions = validity_intervals.withColumn("_period", explode(periods)).hint(
        "merge"
    )
    binned_df = df.withColumn(
        "_period", least(greatest(to_period(at), min_period), max_period)
    )
    has_started = col("_from").isNull() | (col("_from") <= col(at))
    not_expired = col("_until").isNull() | (col(at) < col("_until"))
    return (
        lookup_join(binned_df, binned_versions, [on, "_period"])
        .filter(has_started & not_expired)
        .drop("_period", "_from", "_until")
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys_df`` on all its columns, using null-safe equality."""
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no null-safe match in ``keys_df``, the complement of ``semi_join``."""
    return _filter_by_keys(df, keys_df, "left_anti")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    aliased_keys = keys_df.toDF(*(f"_wanted_{name}" for name in keys_df.columns))
    return df.join(
        aliased_keys,
        [col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys_df.columns],
        how,
    )
