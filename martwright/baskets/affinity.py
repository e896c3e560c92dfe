"""Product affinity: co-purchased pairs, product groups, anchor products and frequent bundles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, get, greatest, lit, size

from martwright.functions.amounts import ratio
from martwright.models.star import Star
from martwright.operators.graph import connected_components, page_rank
from martwright.operators.itemsets import Cooccurrence, frequent_itemsets
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import top_per_group
from martwright.storage.scratch import materialize

# Pairs that co-occur in fewer orders than this are treated as noise.
MIN_SHARED_ORDERS = 3


def _get_basket_items(star: Star) -> DataFrame:
    return star.order_contents().toDF("basket", "item")


def _with_item_order_counts(pairs: DataFrame, cooccurrence: Cooccurrence) -> DataFrame:
    """Add ``orders_a`` and ``orders_b``, the number of baskets containing each item of a pair."""
    item_counts = cooccurrence.item_counts()
    with_orders_a = lookup_join(pairs, item_counts.toDF("item_a", "orders_a"), "item_a")
    return lookup_join(with_orders_a, item_counts.toDF("item_b", "orders_b"), "item_b")


def skus_bought_together(
    star: Star, partners: int = 5, min_shared_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Return the SKUs most often co-purchased with each product, with each pair's confidence and lift."""
    cooccurrence = Cooccurrence(_get_basket_items(star), min_shared_orders)
    pairs = cooccurrence.pairs()
    symmetric_pairs = pairs.unionByName(pairs.toDF("item_b", "item_a", "baskets"))
    top_pairs = top_per_group(
        symmetric_pairs,
        ["item_a"],
        [desc("baskets"), "item_b"],
        partners,
        "partner_rank",
    )
    confidence = ratio("baskets", "orders_a")
    return _with_item_order_counts(top_pairs, cooccurrence).select(
        col("item_a").alias("sku"),
        "partner_rank",
        col("item_b").alias("partner_sku"),
        col("baskets").alias("shared_orders"),
        confidence.alias("confidence"),
        ratio(confidence, ratio("orders_b", cooccurrence.basket_count())).alias("lift"),
    )


def co_purchase_groups(
    star: Star,
    min_shared_orders: int = MIN_SHARED_ORDERS,
    min_share: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Assign each product to a connected component of the co-purchase graph, identified by its lowest SKU.

    Two products have an edge when their shared orders make up at least ``min_share`` of each product's orders, which
    prevents a bestseller from connecting the whole catalog.
    """
    cooccurrence = Cooccurrence(_get_basket_items(star), min_shared_orders)
    pairs = _with_item_order_counts(cooccurrence.pairs(), cooccurrence)
    edges = pairs.filter(
        col("baskets") >= greatest("orders_a", "orders_b") * lit(min_share)
    )
    components = connected_components(
        materialize(edges.select("item_a", "item_b").toDF("source", "target"))
    )
    groups = lookup_join(
        components, components.groupBy("component").count(), "component"
    ).withColumnRenamed("node", "sku")
    return (
        star["dim_product"]
        .join(groups, "sku", "left")
        .select(
            "sku",
            coalesce("component", "sku").alias("group_sku"),
            coalesce("count", lit(1)).alias("group_size"),
        )
    )


def anchor_product_rank(
    star: Star, min_shared_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Compute PageRank on the co-purchase graph. A high score indicates a product that drives other purchases."""
    pairs = Cooccurrence(_get_basket_items(star), min_shared_orders).pairs()
    return page_rank(pairs.toDF("source", "target", "weight")).withColumnRenamed(
        "node", "sku"
    )


def frequent_bundles(star: Star, min_orders: int = 10, max_size: int = 4) -> DataFrame:
    """Return itemsets of two to ``max_size`` SKUs found in at least ``min_orders`` orders, each sorted ascending."""
    return frequent_itemsets(
        _get_basket_items(star), min_orders, max_size, total="all_baskets"
    ).select(
        *(
            get("items", position).alias(f"sku_{position + 1}")
            for position in range(max_size)
        ),
        size("items").alias("bundle_size"),
        col("baskets").alias("orders"),
        ratio("baskets", "all_baskets").alias("support"),
    )
