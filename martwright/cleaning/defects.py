"""Inject defects into clean rows at known rates to verify that cleaning and quality checks catch export errors.

Whether a row is corrupted depends only on its key and the seed, so runs are reproducible.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, explode, lit, sequence, when

from martwright.cleaning.rules import ORDER_ITEMS, ORDERS
from martwright.functions.keys import pick_by_modulo, seeded_uniform, seeded_hash

DEFAULT_SEED = 42
_INVALID_QUANTITIES = (-2, -1, 0)


@dataclass(frozen=True)
class DefectRates:
    """The fraction of rows affected by each defect. The defaults are typical of marketplace exports."""

    missing_state: float = 0.015
    padded_sku: float = 0.02
    bad_quantity: float = 0.006
    repeated_line: float = 0.005
    dollar_price: float = 0.004

    def __post_init__(self) -> None:
        for defect, rate in asdict(self).items():
            if not 0 <= rate <= 1:
                raise ValueError(
                    f"the rate of {defect} must lie between 0 and 1, not {rate}"
                )


DEFAULT_DEFECT_RATES = DefectRates()


def corrupt_lines(
    lines: DataFrame,
    rates: DefectRates = DEFAULT_DEFECT_RATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each line's clean key columns and ``dirty_`` values. Injected duplicates have ``copy_no`` 2."""

    def should_inject(defect: str) -> Column:
        return seeded_uniform(ORDER_ITEMS.key, seed, defect) < getattr(rates, defect)

    padding = when(should_inject("padded_sku"), " ").otherwise("")
    bad_quantity = pick_by_modulo(
        _INVALID_QUANTITIES, seeded_hash(ORDER_ITEMS.key, seed, "quantity")
    )
    currency_symbol = when(should_inject("dollar_price"), "$").otherwise("")
    return lines.select(
        *ORDER_ITEMS.key,
        explode(
            sequence(lit(1), when(should_inject("repeated_line"), 2).otherwise(1))
        ).alias("copy_no"),
        concat(padding, "sku", padding).alias("dirty_sku"),
        when(should_inject("bad_quantity"), bad_quantity)
        .otherwise(col("quantity"))
        .alias("dirty_quantity"),
        concat(currency_symbol, col("unit_price").cast("string")).alias(
            "dirty_unit_price"
        ),
    )


def corrupt_orders(
    orders: DataFrame,
    rates: DefectRates = DEFAULT_DEFECT_RATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set ``customer_state`` to null for a deterministic sample of the clean orders."""
    keep_state = (
        seeded_uniform(ORDERS.key, seed, "missing_state") >= rates.missing_state
    )
    return orders.withColumn("customer_state", when(keep_state, col("customer_state")))
