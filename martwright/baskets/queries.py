"""Market basket queries that run directly on the extracts in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.baskets import affinity
from martwright.models.star import Star
from martwright.operators.frames import cast_decimals_to_double


def skus_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five products most often bought in the same order."""
    return cast_decimals_to_double(
        affinity.skus_bought_together(Star.over_extracts(spark, data_dir))
    )


def co_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products by connected component of the co-purchase graph."""
    return cast_decimals_to_double(
        affinity.co_purchase_groups(Star.over_extracts(spark, data_dir))
    )


def anchor_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's centrality in the co-purchase graph."""
    return cast_decimals_to_double(
        affinity.anchor_product_rank(Star.over_extracts(spark, data_dir))
    )


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of two to four products that are frequently ordered together."""
    return cast_decimals_to_double(
        affinity.frequent_bundles(Star.over_extracts(spark, data_dir))
    )
