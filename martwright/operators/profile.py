"""Column statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def profile_columns(
    df: DataFrame, columns: Sequence[str], **measures: Callable[[Column], Column]
) -> DataFrame:
    """Compute the given aggregates for each column in a single scan, returning one row per ``column_name``."""

    def build_profile(name: str) -> Column:
        agg_exprs = (
            measure(col(name)).alias(alias) for alias, measure in measures.items()
        )
        return struct(lit(name).alias("column_name"), *agg_exprs)

    return df.agg(array(*map(build_profile, columns)).alias("profiles")).select(
        inline("profiles")
    )
