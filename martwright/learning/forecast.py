"""Forecast each SKU's unit sales for the next four weeks from the previous twelve."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
)

from martwright.business import WHOLESALE_CHANNEL
from martwright.concurrency import run_concurrently
from martwright.functions.amounts import zero_if_null, total
from martwright.learning.linear import linear_score
from martwright.models.marts import get_last_sale_date
from martwright.models.star import Star
from martwright.storage.scratch import materialize

PERIOD_DAYS = 28
_LOOKBACK_PERIODS = 3
_IRLS_ITERATIONS = 4
_RIDGE_PENALTY = 0.01

# Lag windows for retail units, as [start, end) days before the forecast origin. Wholesale orders are rare and
# large, so they form a single feature over the whole lookback.
_RETAIL_LAGS = {
    "week_1": (0, 7),
    "week_2": (7, 14),
    "weeks_3_4": (14, 28),
    "weeks_5_8": (28, 56),
    "weeks_9_12": (56, 84),
}
_FEATURES = (*_RETAIL_LAGS, "wholesale")

# Naive forecast (last period's retail plus mean wholesale). The ridge penalty shrinks toward these coefficients.
_BASELINE_COEFFICIENTS = np.array(
    [*(end <= PERIOD_DAYS for _, end in _RETAIL_LAGS.values()), 1 / _LOOKBACK_PERIODS]
)

# Forecast origins, in periods before the last sale date.
_NEXT_ORIGIN = 0
_TEST_ORIGIN = 1


def demand_forecast(star: Star) -> DataFrame:
    """Return each SKU's ``next_forecast`` and an out-of-sample ``test_forecast`` for the last period.

    Each forecast uses one regression pooled over all SKUs and earlier origins. ``actual_units`` (last period's sales)
    and ``baseline_units`` (the period before) allow the backtest to be compared with a naive forecast.
    """
    examples = materialize(
        _build_examples(star.daily_sales("quantity", by=["channel"]))
    )
    forecasts = run_concurrently(
        star.spark,
        (_TEST_ORIGIN, _NEXT_ORIGIN),
        lambda origin: _fit_forecast(examples, origin),
    )
    is_test = col("origin") == _TEST_ORIGIN
    is_next = col("origin") == _NEXT_ORIGIN
    sku_forecasts = (
        examples.filter(is_test | is_next)
        .groupBy("sku")
        .agg(
            total("outcome", where=is_test).alias("actual_units"),
            total("last_period", where=is_test).alias("baseline_units"),
            total(forecasts[_TEST_ORIGIN], where=is_test).alias("test_forecast"),
            total(forecasts[_NEXT_ORIGIN], where=is_next).alias("next_forecast"),
        )
    )
    metric_cols = (zero_if_null(name).alias(name) for name in sku_forecasts.columns[1:])
    return (
        star["dim_product"]
        .join(sku_forecasts, "sku", "left")
        .select("sku", *metric_cols)
    )


def _build_examples(sales: DataFrame) -> DataFrame:
    """Build lag features and the ``outcome`` label for each SKU and origin with sales in its lookback or horizon."""
    lag = col("age_days") - col("origin") * PERIOD_DAYS
    is_wholesale = col("channel") == WHOLESALE_CHANNEL
    period = floor(col("age_days") / PERIOD_DAYS)
    retail_features = (
        total("quantity", where=~is_wholesale & (lag >= start) & (lag < end)).alias(
            name
        )
        for name, (start, end) in _RETAIL_LAGS.items()
    )
    return (
        sales.withColumn("age_days", datediff(get_last_sale_date(sales), "order_date"))
        .withColumn(
            "origin",
            explode(
                sequence(greatest(period + 1 - _LOOKBACK_PERIODS, lit(0)), period + 1)
            ),
        )
        .groupBy("sku", "origin")
        .agg(
            *retail_features,
            total("quantity", where=is_wholesale & (lag >= 0)).alias("wholesale"),
            total("quantity", where=(lag >= 0) & (lag < PERIOD_DAYS)).alias(
                "last_period"
            ),
            total("quantity", where=lag < 0).alias("outcome"),
        )
    )


def _fit_forecast(examples: DataFrame, origin: int) -> Column:
    """Fit a Huber regression on the outcomes known at ``origin`` and return the forecast expression.

    A small ridge penalty keeps the fit solvable with few or no examples. The Huber threshold scales with the square
    root of the demand level, like the standard deviation of a count, so one outlier order cannot skew the pooled model.
    """
    features = [col(name).cast("double") for name in _FEATURES]
    level = sum(features) / _LOOKBACK_PERIODS
    train_df = examples.filter((col("origin") > origin) & (level > 0))
    cross_products = (
        f"coalesce(sum(weight * {x} * {y}), 0)"
        for x in _FEATURES
        for y in (*_FEATURES, "outcome")
    )
    moments = expr(f"array({', '.join(cross_products)})")
    scale = sqrt(level + 1)
    coefficients = _BASELINE_COEFFICIENTS
    for _ in range(_IRLS_ITERATIONS):
        abs_error = F.abs(col("outcome") - linear_score(features, coefficients))
        weighted_df = train_df.withColumn(
            "weight", 1 / (scale * greatest(scale, abs_error))
        )
        sums = np.reshape(weighted_df.agg(moments).first()[0], (len(features), -1))
        coefficients = np.linalg.solve(
            sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)),
            sums[:, -1] + _RIDGE_PENALTY * _BASELINE_COEFFICIENTS,
        )
    return greatest(linear_score(features, coefficients), lit(0.0))
