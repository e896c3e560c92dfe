"""Explicit schemas for the four entities that every source provides. Schemas are never inferred."""

# The columns of each entity, as sources export them.
SOURCE_COLUMNS = {
    "products": (
        "sku",
        "category",
        "product_line",
        "title",
        "color",
        "size",
        "msrp",
        "unit_cost",
    ),
    "orders": ("order_id", "order_ts", "channel", "customer_state", "ship_country"),
    "order_items": ("order_id", "sku", "quantity", "unit_price", "discount_pct"),
    "inventory_snapshots": ("snapshot_date", "sku", "on_hand_units", "reorder_point"),
}
ENTITIES = tuple(SOURCE_COLUMNS)

# Reference table of accepted product categories, maintained manually rather than extracted.
CATEGORIES = "catalog_categories"
CATEGORIES_SCHEMA = "category string, product_line string, base_msrp decimal(10,2), cost_ratio decimal(4,2)"

# Identify the extraction run and source connector that produced each row.
LINEAGE_COLUMNS = ("_extracted_at", "_source")
_LINEAGE_FIELDS = "_extracted_at timestamp, _source string"

_CLEAN_FIELDS = {
    "products": (
        "sku string, category string, product_line string, title string, color string, size string, "
        "msrp decimal(12,2), unit_cost decimal(12,2)"
    ),
    "orders": "order_id string, order_ts timestamp, channel string, customer_state string, ship_country string",
    "order_items": (
        "order_id string, sku string, quantity int, unit_price decimal(12,2), discount_pct double, "
        "line_gross decimal(23,2)"
    ),
    "inventory_snapshots": "snapshot_date date, sku string, on_hand_units int, reorder_point int",
}


def source_schema(entity: str) -> str:
    """Return an entity's source DDL schema, in which every column is a string."""
    return ", ".join(f"{column} string" for column in SOURCE_COLUMNS[entity])


def raw_schema(entity: str) -> str:
    """Return an entity's raw-layer DDL schema: string columns plus lineage columns."""
    return f"{source_schema(entity)}, {_LINEAGE_FIELDS}"


def clean_schema(entity: str) -> str:
    """Return an entity's clean-layer DDL schema: typed columns, with money as decimals, plus lineage columns."""
    return f"{_CLEAN_FIELDS[entity]}, {_LINEAGE_FIELDS}"
