"""Scalable rankings, running totals and medians. A plain window function would sort each group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, row_number, spark_partition_id

from martwright.storage.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``rank_col``.

    Spark applies limits of up to 1000 in each task before the shuffle, so even large groups shuffle few rows.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= limit)


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
) -> DataFrame:
    """Add each row's ``position`` in its group, and the ``running_total`` and ``group_total`` of ``value_col``.

    ``order_by`` must have no ties, and ``value_col`` and ``group_cols`` must not contain nulls. If ``group_cols`` is
    empty, the whole table is one group. Rows are range-partitioned by the sort order. Each partition is numbered
    independently and then offset by the totals of the preceding partitions, so only those totals (one row per
    partition) need to be processed in a single task.
    """
    # Range boundaries are sampled. Materialize the result so that a task retry cannot produce different ones.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {"_table": lit(0), "_range": spark_partition_id()}
        )
    )
    group_keys = ["_table", *group_cols]
    partition_keys = [*group_cols, "_range"]
    offset_window = Window.partitionBy(*group_keys).orderBy("_range")
    offsets_df = (
        partitioned_df.groupBy(*group_keys, "_range")
        .agg(F.count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .select(
            *partition_keys,
            (F.sum("_rows").over(offset_window) - col("_rows")).alias("_rows_before"),
            (F.sum("_sum").over(offset_window) - col("_sum")).alias("_sum_before"),
            F.sum("_sum").over(Window.partitionBy(*group_keys)).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = partitioned_df.withColumns(
        {
            "_number": row_number().over(running_window),
            "_sum": F.sum(value_col).over(running_window),
        }
    )
    return ranked_df.join(offsets_df, partition_keys).select(
        *df.columns,
        (col("_rows_before") + col("_number")).alias("position"),
        (col("_sum_before") + col("_sum")).alias("running_total"),
        "group_total",
    )


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bucket_width: int = 1000
) -> DataFrame:
    """Return each group's row count (``values``) and exact ``median``. Group keys and values must not be null.

    Spark's built-in ``median`` buffers all of a group's values in one task's memory. This instead counts each
    distinct value, uses bucket counts to find the buckets containing the median, and sorts only those. For amounts
    with cent precision, a task processes at most ``100 * bucket_width`` rows per bucket, regardless of group size.
    """
    value_counts_df = (
        df.groupBy(*group_cols, value_col)
        .count()
        .withColumn("_bucket", floor(col(value_col) / bucket_width))
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_count = col("_last")
    count = col("count")
    midpoint = col("values") / 2
    spans_midpoint = (cumulative_count >= midpoint) & (
        cumulative_count - count <= midpoint
    )
    median_buckets_df = (
        value_counts_df.groupBy(*group_cols, "_bucket")
        .agg(F.sum("count").alias("count"))
        .withColumn("values", F.sum("count").over(group_window))
        .withColumn("_last", F.sum("count").over(group_window.orderBy("_bucket")))
        .filter(spans_midpoint)
        .select(
            *group_cols,
            "_bucket",
            "values",
            (cumulative_count - count).alias("_before"),
        )
    )
    bucket_window = Window.partitionBy(*group_cols, "_bucket").orderBy(value_col)
    return (
        value_counts_df.join(median_buckets_df, [*group_cols, "_bucket"])
        .withColumn("_last", col("_before") + F.sum("count").over(bucket_window))
        .filter(spans_midpoint)
        .groupBy(*group_cols, "values")
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias("median"))
    )
