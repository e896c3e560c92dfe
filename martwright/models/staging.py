"""Staging models: cleaned entities without lineage columns, plus derived columns shared by downstream models.

Each is a list of SQL expressions, so the same definition serves as a catalog view and as a DataFrame projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.entities import SOURCE_COLUMNS
from martwright.functions.dates import utc_date_sql

ORDER_DATE = f"{utc_date_sql('order_ts')} AS order_date"


@dataclass(frozen=True)
class StagingModel:
    """A projection of one cleaned entity."""

    entity: str
    expressions: tuple[str, ...]

    def __call__(self, cleaned_df: DataFrame) -> DataFrame:
        return cleaned_df.selectExpr(*self.expressions)


# Dividing two decimal amounts gives a scale of 15, enough to round exactly to four decimal places.
stg_products = StagingModel(
    "products",
    (
        *SOURCE_COLUMNS["products"],
        "round(try_divide(msrp - unit_cost, msrp), 4) AS gross_margin",
    ),
)
stg_orders = StagingModel("orders", (*SOURCE_COLUMNS["orders"], ORDER_DATE))
stg_order_items = StagingModel(
    "order_items",
    (
        "order_id",
        "sku",
        "quantity",
        "unit_price",
        "coalesce(discount_pct, 0D) AS discount_pct",
        "line_gross",
    ),
)
stg_inventory = StagingModel(
    "inventory_snapshots", SOURCE_COLUMNS["inventory_snapshots"]
)

STAGING_MODELS = {
    "stg_products": stg_products,
    "stg_orders": stg_orders,
    "stg_order_items": stg_order_items,
    "stg_inventory": stg_inventory,
}
