"""Exponential smoothing of weekly demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    datediff,
    floor,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from martwright.models.marts import get_last_sale_date
from martwright.models.star import Star

ALPHAS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

# Treat sums of squared errors within this tolerance as equal, to ignore floating-point noise.
_TOLERANCE = 1e-9


def demand_smoothing(star: Star, alphas: Sequence[float] = ALPHAS) -> DataFrame:
    """Return each SKU's smoothed weekly units, using the ``alpha`` with the lowest one-step-ahead squared error.

    Weeks are counted back from the last sale date. Each series is a sparse array of weeks with sales, so its size
    is bounded by the date range. Weeks without sales are handled in closed form.
    """
    sales = star.daily_sales("quantity")
    series_df = (
        sales.withColumn(
            "weeks_ago", floor(datediff(get_last_sale_date(sales), "order_date") / 7)
        )
        .groupBy("sku", "weeks_ago")
        .agg(F.sum("quantity").cast("double").alias("units"))
        .groupBy("sku")
        .agg(
            (F.max("weeks_ago") + 1).cast("int").alias("weeks"),
            sort_array(collect_list(struct("weeks_ago", "units")), asc=False).alias(
                "series"
            ),
        )
    )
    fitted_df = series_df.withColumn(
        "fits",
        transform(
            lit(sorted(alphas)),
            lambda alpha: _fit_exponential_smoothing(col("series"), alpha),
        ),
    )
    min_error = array_min("fits.squared_error")
    best_fit = F.slice(
        F.filter(
            "fits", lambda fit: fit["squared_error"] <= min_error * (1 + _TOLERANCE)
        ),
        1,
        1,
    )
    return fitted_df.select("sku", "weeks", inline(best_fit))


def _fit_exponential_smoothing(series: Column, alpha: Column) -> Column:
    """Smooth a series and return a struct of ``alpha``, ``squared_error`` and the final level."""
    decay = 1 - alpha

    def make_state(weeks_ago: Column, level: Column, error: Column) -> Column:
        return struct(
            weeks_ago.alias("weeks_ago"), level.alias("level"), error.alias("error")
        )

    def apply_gap(acc: Column, gap_weeks: Column) -> tuple[Column, Column]:
        # Without sales the level decays geometrically, and each week's forecast error equals the level.
        level = acc["level"] * F.pow(decay, gap_weeks)
        return level, acc["error"] + (acc["level"] * acc["level"] - level * level) / (
            1 - decay * decay
        )

    def update_state(acc: Column, week: Column) -> Column:
        level, error = apply_gap(acc, acc["weeks_ago"] - week["weeks_ago"] - 1)
        return make_state(
            week["weeks_ago"],
            alpha * week["units"] + decay * level,
            error + F.pow(week["units"] - level, 2),
        )

    def finish(acc: Column) -> Column:
        level, error = apply_gap(acc, acc["weeks_ago"])
        squared_error = when(error < _TOLERANCE, 0.0).otherwise(error)
        return struct(
            alpha.alias("alpha"),
            squared_error.alias("squared_error"),
            level.alias("weekly_units"),
        )

    initial_state = make_state(series[0]["weeks_ago"], series[0]["units"], lit(0.0))
    return aggregate(
        F.slice(series, 2, size(series)), initial_state, update_state, finish
    )
