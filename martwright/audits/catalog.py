"""Audits of product master data against the catalog plan."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, floor, lit, when

from martwright.entities import CATEGORIES
from martwright.functions.keys import stable_hash
from martwright.models.star import Star
from martwright.operators.joins import lookup_join

# Valid gross margin range for a correctly costed product.
MIN_VALID_MARGIN = Decimal("0.15")
MAX_VALID_MARGIN = Decimal("0.85")

# Catalog plan parameters: the number of colours and sizes, the divisor that makes a product's size independent of its
# colour, and the steps by which planned prices vary around their category's base price.
COLOR_SLOTS = 8
SIZE_SLOTS = 9
SIZE_DIVISOR = 7
MIN_PRICE_FACTOR = Decimal("0.75")
PRICE_FACTOR_STEP = Decimal("0.01")
PRICE_FACTOR_STEPS = 50

_CENT = Decimal("0.01")


def product_margin_audit(star: Star) -> DataFrame:
    """Return products with an invalid cost or margin, labelled with the first check they fail."""
    cost = col("unit_cost")
    margin = col("gross_margin")
    failure_reason = (
        when(cost.isNull(), "cost_missing")
        .when(cost <= 0, "cost_not_positive")
        .when(cost >= col("msrp"), "cost_not_below_price")
        .when(margin < MIN_VALID_MARGIN, "margin_low")
        .when(margin > MAX_VALID_MARGIN, "margin_high")
    )
    output_columns = ("sku", "category", "msrp", "unit_cost", "gross_margin")
    audited_products = star["dim_product"].select(
        *output_columns, failure_reason.alias("problem")
    )
    return audited_products.filter(col("problem").isNotNull())


def stable_sku_attributes(star: Star) -> DataFrame:
    """Derive each product's colour slot, size slot, planned price (ending in .99) and cost from its SKU hash."""
    sku_hash = col("sku_hash")
    price_factor = lit(MIN_PRICE_FACTOR) + (sku_hash % PRICE_FACTOR_STEPS).cast(
        "int"
    ) * lit(PRICE_FACTOR_STEP)
    price = bround(col("base_msrp") * price_factor) - lit(_CENT)
    products = lookup_join(
        star["dim_product"].select("sku", "category"),
        star[CATEGORIES],
        "category",
        "left",
    )
    return products.withColumn("sku_hash", stable_hash("sku")).select(
        "sku",
        "sku_hash",
        (sku_hash % COLOR_SLOTS).cast("int").alias("color_slot"),
        (floor(sku_hash / SIZE_DIVISOR) % SIZE_SLOTS).cast("int").alias("size_slot"),
        price.alias("planned_msrp"),
        F.round(price * col("cost_ratio"), 2).alias("planned_cost"),
    )
