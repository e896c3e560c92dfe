"""The product master as a Type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from martwright.cleaning.rules import PRODUCTS
from martwright.operators.dedup import deduplicate_by_key

TRACKED_COLUMNS = ("category", "msrp", "unit_cost")


def build_product_versions(raw_products: DataFrame) -> DataFrame:
    """Build SCD Type 2 product history, starting a new version at each extract where ``TRACKED_COLUMNS`` change.

    Rows are first deduplicated by product and extract, so a window partition has at most one row per extract,
    however many duplicates the source sent.
    """
    sku_window = Window.partitionBy("sku").orderBy("valid_from")
    tracked_values = struct(*TRACKED_COLUMNS)
    deduplicated = deduplicate_by_key(
        PRODUCTS.valid(raw_products), ["sku", "_extracted_at"], PRODUCTS.attributes
    )
    return (
        deduplicated.withColumnRenamed("_extracted_at", "valid_from")
        .withColumn(
            "is_repeat", tracked_values.eqNullSafe(lag(tracked_values).over(sku_window))
        )
        .filter(~col("is_repeat"))
        .select(
            "sku",
            row_number().over(sku_window).alias("version_no"),
            *TRACKED_COLUMNS,
            "valid_from",
            lead("valid_from").over(sku_window).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )
