"""Cluster SKUs by sales pattern."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, stddev_pop

from martwright.business import WHOLESALE_CHANNEL
from martwright.concurrency import run_concurrently
from martwright.functions.amounts import ratio, total
from martwright.learning.linear import feature_vector
from martwright.models.star import Star
from martwright.storage.scratch import materialize

_FEATURES = ("log_units", "log_price", "wholesale_share", "discount_share")
_SEEDS = (1, 2, 3)
_PRODUCTS_PER_TASK = 50_000
_SPREAD_TOLERANCE = 1e-12


def sku_segments(star: Star, segments: int = 5) -> DataFrame:
    """Return volume, price, wholesale share, discount share and a k-means ``segment`` for each SKU with sales.

    Features are scaled to unit variance. K-means runs with several seeds, and the lowest-cost model is used.
    """
    units = F.sum("quantity")
    products = materialize(
        star["fct_orders"]
        .groupBy("sku")
        .agg(
            log(units).alias("log_units"),
            log(ratio(F.sum("line_gross"), units)).alias("log_price"),
            ratio(
                total("quantity", where=col("channel") == WHOLESALE_CHANNEL), units
            ).alias("wholesale_share"),
            ratio(total("quantity", where=col("discount_pct") > 0), units).alias(
                "discount_share"
            ),
        )
    )
    num_products, *stddevs = products.agg(
        count("*"), *map(stddev_pop, _FEATURES)
    ).first()
    scaled_features = [
        col(name) / float(f"{stddev:.9g}")
        for name, stddev in zip(_FEATURES, stddevs, strict=True)
        if stddev and stddev > _SPREAD_TOLERANCE
    ]
    if not scaled_features:
        return products.withColumn("segment", lit(0))
    # Initial centroids are sampled by row position, so partition and sort deterministically for reproducible results.
    features_df = (
        products.repartition(math.ceil(num_products / _PRODUCTS_PER_TASK) + 1, "sku")
        .sortWithinPartitions("sku")
        .select("*", feature_vector(scaled_features))
    )
    models = run_concurrently(
        star.spark,
        _SEEDS,
        lambda seed: KMeans(k=segments, seed=seed, maxIter=100, tol=5e-3).fit(
            features_df
        ),
    )
    best_model = min(
        models.values(),
        key=lambda model: round(model.summary.trainingCost / num_products, 6),
    )
    return (
        best_model.setPredictionCol("segment").transform(features_df).drop("features")
    )
