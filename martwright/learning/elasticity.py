"""Price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, covar_pop, log, trunc, var_pop

from martwright.business import WHOLESALE_CHANNEL
from martwright.functions.amounts import ratio
from martwright.models.star import Star
from martwright.operators.ranking import exact_median


def price_elasticity(star: Star) -> DataFrame:
    """Estimate elasticity per category by regressing log weekly retail units on log median price with SKU fixed effects.

    Uses the within estimator (the pooled slope after demeaning by SKU), which needs only two aggregations and avoids
    a design matrix with a dummy column per SKU.
    """
    group_keys = ["sku", "week"]
    retail_lines = (
        star.reusable(
            "fct_orders", "sku", "order_date", "channel", "quantity", "unit_price"
        )
        .filter(col("channel") != WHOLESALE_CHANNEL)
        .withColumn("week", trunc("order_date", "week"))
    )
    weekly_units = retail_lines.groupBy(*group_keys).agg(
        F.sum("quantity").alias("units")
    )
    weekly_sales = exact_median(retail_lines, group_keys, "unit_price").join(
        weekly_units, group_keys
    )
    log_price = log("median")
    log_units = log("units")
    num_weeks = count("*")
    sku_stats = weekly_sales.groupBy("sku").agg(
        num_weeks.alias("observations"),
        (covar_pop(log_price, log_units) * num_weeks).alias("co_movement"),
        (var_pop(log_price) * num_weeks).alias("price_movement"),
        (F.min("median") < F.max("median")).alias("price_varies"),
    )
    return (
        sku_stats.filter("price_varies")
        .join(star["dim_product"], "sku")
        .groupBy("category")
        .agg(
            count("*").alias("skus"),
            F.sum("observations").alias("observations"),
            ratio(F.sum("co_movement"), F.sum("price_movement")).alias("elasticity"),
        )
    )
