"""Parsing, validation and deduplication rules for each entity.

Batch jobs, merges, streams and audits all share these rules, which keeps their results consistent.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    struct,
    trim,
    when,
)

from martwright.entities import LINEAGE_COLUMNS, SOURCE_COLUMNS
from martwright.functions import parsing
from martwright.operators.dedup import deduplicate_by_key
from martwright.operators.sieve import split_duplicate_candidates


@dataclass(frozen=True)
class Requirement:
    """A constraint that a value be non-null and optionally positive, with a rejection reason for each violation."""

    if_null: str
    if_not_positive: str | None = None

    def is_met(self, value: Column) -> Column:
        """Return whether the value satisfies the constraint. The result is never null."""
        return (
            value.isNotNull() & (value > 0)
            if self.if_not_positive
            else value.isNotNull()
        )

    def reason(self, value: Column) -> Column:
        """Return the rejection reason, or null if the value is valid."""
        reason = when(value.isNull(), self.if_null)
        return (
            reason.when(value <= 0, self.if_not_positive)
            if self.if_not_positive
            else reason
        )


@dataclass(frozen=True)
class CleaningRule:
    """Cleaning logic for one entity. Columns without a parser pass through unchanged.

    Each attribute in ``read_alone`` is resolved by a separate aggregate, so Spark can prune the attributes after it
    when a query does not need them.
    """

    entity: str
    key: tuple[str, ...]
    parsers: Mapping[str, Callable[[Column], Column]]
    requirements: Mapping[str, Requirement]
    derived: Mapping[str, str] = field(default_factory=dict)
    read_alone: tuple[str, ...] = ()

    @property
    def attributes(self) -> tuple[str, ...]:
        """The non-key source columns."""
        return tuple(
            column for column in SOURCE_COLUMNS[self.entity] if column not in self.key
        )

    @property
    def precedence(self) -> tuple[str, ...]:
        """The deduplication order: latest extract first, with the other columns as deterministic tie-breakers."""
        return ("_extracted_at", *self.attributes, "_source")

    def is_usable(self, column: str) -> Column:
        """Return a predicate on typed rows that checks whether ``column`` meets its requirement."""
        return self.requirements[column].is_met(col(column))

    def is_valid(self) -> Column:
        """Return a predicate on typed rows that checks whether every requirement is met."""
        return reduce(operator.and_, map(self.is_usable, self.requirements))

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse raw values and add the derived columns without dropping any rows."""
        columns = SOURCE_COLUMNS[self.entity]
        parsed_columns = (
            f"_required.{name}" if name in self.requirements else self._parsed(name)
            for name in columns
        )
        df = self._with_required(raw_df).select(*parsed_columns, *LINEAGE_COLUMNS)
        if not self.derived:
            return df
        return df.select(
            *columns,
            *(expr(sql).alias(name) for name, sql in self.derived.items()),
            *LINEAGE_COLUMNS,
        )

    def valid(self, raw_df: DataFrame) -> DataFrame:
        """Return the typed rows that meet every requirement, including duplicates."""
        return self.typed(raw_df).filter(self.is_valid())

    def clean(self, raw_df: DataFrame, **measures: Column) -> DataFrame:
        """Return the latest valid row per key. Invalid rows are dropped first, so they never replace a valid one."""
        sort_columns = {
            name: self.precedence[: self.precedence.index(name) + 1]
            for name in self.read_alone
        }
        attribute_aggs = {
            f"_{name}": F.max(struct(*columns))[name]
            for name, columns in sort_columns.items()
        }
        deduped_df = deduplicate_by_key(
            self.valid(raw_df).drop(*self.derived),
            self.key,
            self.precedence,
            **attribute_aggs,
            **measures,
        )
        deduped_df = deduped_df.drop(*sort_columns).withColumnsRenamed(
            dict(zip(attribute_aggs, sort_columns, strict=True))
        )
        return deduped_df.select(*self._clean_columns(), *measures)

    def clean_in_bulk(self, raw_df: DataFrame) -> DataFrame:
        """Return the same rows as ``clean``, optimized for a large stored table with mostly unique keys.

        Rows with a unique key skip the sort and shuffle, at the cost of two extra scans.
        """
        candidates_df, unique_df = split_duplicate_candidates(
            self.valid(raw_df).drop(*self.derived), self.key
        )
        deduped_df = unique_df.unionByName(
            deduplicate_by_key(candidates_df, self.key, self.precedence)
        )
        return deduped_df.select(*self._clean_columns())

    def with_derived(self, df: DataFrame) -> DataFrame:
        """Recompute the derived columns on typed rows, so upstream steps can omit them."""
        return (
            df.withColumns({name: expr(sql) for name, sql in self.derived.items()})
            if self.derived
            else df
        )

    def quarantined(self, raw_df: DataFrame) -> DataFrame:
        """Return invalid rows with their raw values and a comma-separated list of all rejection ``reasons``."""
        reasons = [
            requirement.reason(col(f"_required.{name}"))
            for name, requirement in self.requirements.items()
        ]
        invalid_df = self._with_required(raw_df).filter(coalesce(*reasons).isNotNull())
        return invalid_df.select(
            *SOURCE_COLUMNS[self.entity],
            *LINEAGE_COLUMNS,
            concat_ws(",", *reasons).alias("reasons"),
        )

    def _clean_columns(self) -> list[Column | str]:
        derived_columns = (expr(sql).alias(name) for name, sql in self.derived.items())
        return [*SOURCE_COLUMNS[self.entity], *derived_columns, *LINEAGE_COLUMNS]

    def _parsed(self, column: str) -> Column:
        return (
            self.parsers[column](col(column)).alias(column)
            if column in self.parsers
            else col(column)
        )

    def _with_required(self, raw_df: DataFrame) -> DataFrame:
        # Predicate pushdown through a projection inlines the expression, which would parse each value once per
        # condition on it. A generator blocks that pushdown, so exploding a one-element array parses it only once.
        return raw_df.withColumn(
            "_required", explode(array(struct(*map(self._parsed, self.requirements))))
        )


PRODUCTS = CleaningRule(
    entity="products",
    key=("sku",),
    parsers={
        "sku": trim,
        "msrp": parsing.parse_money,
        "unit_cost": parsing.parse_money,
    },
    requirements={
        "sku": Requirement("sku_missing"),
        "msrp": Requirement("msrp_unreadable", "msrp_not_positive"),
    },
    read_alone=("category",),
)

ORDERS = CleaningRule(
    entity="orders",
    key=("order_id",),
    parsers={
        "order_ts": parsing.parse_instant,
        "channel": parsing.normalize_code,
        "customer_state": trim,
    },
    requirements={
        "order_id": Requirement("order_id_missing"),
        "order_ts": Requirement("time_unreadable"),
    },
)

# Exports have no line number, so an order's lines with the same product, quantity and price are treated as duplicates.
ORDER_ITEMS = CleaningRule(
    entity="order_items",
    key=("order_id", "sku", "quantity", "unit_price"),
    parsers={
        "sku": trim,
        "quantity": parsing.parse_count,
        "unit_price": parsing.repair_price,
        "discount_pct": parsing.parse_number,
    },
    requirements={
        "sku": Requirement("sku_missing"),
        "quantity": Requirement("quantity_unreadable", "quantity_not_positive"),
        "unit_price": Requirement("price_unreadable", "price_not_positive"),
    },
    derived={"line_gross": "quantity * unit_price"},
)

INVENTORY = CleaningRule(
    entity="inventory_snapshots",
    key=("snapshot_date", "sku"),
    parsers={
        "snapshot_date": parsing.parse_day,
        "sku": trim,
        "on_hand_units": parsing.parse_count,
        "reorder_point": parsing.parse_count,
    },
    requirements={
        "snapshot_date": Requirement("date_unreadable"),
        "sku": Requirement("sku_missing"),
    },
)

RULES = {rule.entity: rule for rule in (PRODUCTS, ORDERS, ORDER_ITEMS, INVENTORY)}
