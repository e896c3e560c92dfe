"""Predict the probability of a stockout within the lead time."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, exp, lit, log1p

from martwright.inventory.stockouts import with_stockout_outcome
from martwright.inventory.timeline import (
    STOCK_COUNT_COLUMNS,
    last_snapshot_day,
    compute_daily_velocity,
)
from martwright.learning.linear import feature_vector, linear_score
from martwright.models.star import Star
from martwright.storage.scratch import materialize

# Log-transforming these lets a linear model represent days of cover while still weighting the stock level separately.
_FEATURES = ("on_hand_units", "units_7d", "units_28d")


def stockout_prediction(star: Star) -> DataFrame:
    """Return the predicted stockout probability and actual outcome for each SKU in stock at the cutoff.

    The cutoff is one lead time before the last snapshot. A logistic regression is trained on earlier in-stock days
    whose label window ends by the cutoff. Features are backward-looking, so there is no leakage from later data.
    """
    horizon = star.lead_time_days
    stock = star.reusable("fct_inventory_snapshot", *STOCK_COUNT_COLUMNS)
    days_before_cutoff = col("days_before_cutoff")
    examples = materialize(
        with_stockout_outcome(
            compute_daily_velocity(stock, star["fct_orders"], horizon), horizon
        )
        .withColumn(
            "days_before_cutoff",
            datediff(last_snapshot_day(stock), "snapshot_date") - horizon,
        )
        .filter(
            (col("on_hand_units") > 0)
            & ((days_before_cutoff == 0) | (days_before_cutoff >= horizon))
        )
        .select("sku", *_FEATURES, "ran_out", days_before_cutoff)
    )
    probability = _fit_stockout_probability(
        examples.filter((days_before_cutoff >= horizon) & col("ran_out").isNotNull())
    )
    return examples.filter(days_before_cutoff == 0).select(
        "sku", "on_hand_units", "ran_out", probability.alias("probability")
    )


def _fit_stockout_probability(train_df: DataFrame) -> Column:
    num_examples, num_stockouts = train_df.agg(count("*"), count_if("ran_out")).first()
    if num_stockouts in (0, num_examples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return lit((num_stockouts + 1) / (num_examples + 2))
    features = [log1p(name) for name in _FEATURES]
    labeled_df = train_df.select(
        feature_vector(features), col("ran_out").cast("double").alias("label")
    )
    model = LogisticRegression(regParam=1e-4).fit(labeled_df)
    return 1 / (1 + exp(-linear_score(features, model.coefficients, model.intercept)))
