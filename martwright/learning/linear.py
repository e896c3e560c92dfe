"""Shared helpers for linear models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, lit

# Distributed training sums in a nondeterministic order, which adds floating-point noise to the coefficients.
# Rounding them keeps predictions reproducible.
_DECIMAL_PLACES = 6


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble columns into an MLlib ``features`` vector."""
    return array_to_vector(
        array(*(feature.cast("double") for feature in features))
    ).alias("features")


def linear_score(
    features: Sequence[Column], coefficients: Sequence[float], intercept: float = 0.0
) -> Column:
    """Return a fitted linear model's score as a column expression."""
    terms = (
        feature * round(float(weight), _DECIMAL_PLACES)
        for feature, weight in zip(features, coefficients, strict=True)
    )
    return sum(terms, lit(round(float(intercept), _DECIMAL_PLACES)))
