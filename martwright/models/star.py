"""Resolve star schema tables by name, reading stored tables from the warehouse and computing the rest."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.business import LEAD_TIME_DAYS, validate_lead_time
from martwright.cleaning.rules import RULES
from martwright.concurrency import run_concurrently
from martwright.entities import CATEGORIES, ENTITIES
from martwright.models import dimensions, facts, marts
from martwright.models.staging import ORDER_DATE, STAGING_MODELS
from martwright.sources.tables import read_categories, read_raw
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import (
    MONTH_PARTITION,
    Warehouse,
    sort_partitions_by_month,
)


@dataclass(frozen=True)
class Model:
    """Defines how a model is built from upstream tables and how it is stored.

    ``rows`` builds the base DataFrame and ``finish`` adds row-level derived columns. ``finish`` is a separate step to
    keep those columns out of the sort that groups rows by the month of ``by_month_of``. Each monthly file is sorted by
    ``then_by``, since clustering similar rows improves compression. ``whole_rows`` returns the same result as ``rows``
    using a plan that is cheaper when no columns are pruned.
    """

    rows: Callable[[Star], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df
    by_month_of: str | None = None
    then_by: tuple[str, ...] = ()
    whole_rows: Callable[[Star], DataFrame] | None = None

    def plan(self, star: Star) -> DataFrame:
        """Build the model's DataFrame without writing it to the warehouse."""
        return self.finish(self.rows(star))

    def store(self, star: Star, warehouse: Warehouse, name: str) -> DataFrame:
        """Overwrite the model's warehouse table and return it."""
        df = (self.whole_rows or self.rows)(star)
        if self.by_month_of:
            df = sort_partitions_by_month(df, self.by_month_of, *self.then_by)
        return warehouse.save(name, self.finish(df), self.by_month_of)


def _build_sales_lines(star: Star, **layout: bool) -> DataFrame:
    order_items = star["stg_order_items"]
    orders = star["stg_orders"]
    return facts.build_sales_lines(
        order_items, orders, star["dim_product"], star["dim_channel"], **layout
    )


def _build_full_sales_lines(star: Star) -> DataFrame:
    # Derive order_date from the timestamp after the joins to avoid shuffling it.
    orders = star["stg_orders"].drop("order_date")
    sales = facts.build_sales_lines(
        star["stg_order_items"],
        orders,
        star["dim_product"],
        star["dim_channel"],
        sorted_ids=True,
    )
    return sales.selectExpr("*", ORDER_DATE)


def _build_sku_velocity(star: Star) -> DataFrame:
    sales = star.daily_sales("quantity", "line_net_margin")
    return marts.mart_sku_velocity(
        star["dim_product"], sales, star.current_stock(), star.lead_time_days
    )


def _build_channel_performance(star: Star) -> DataFrame:
    return marts.mart_channel_performance(
        star["fct_orders"], star.is_stored("fct_orders")
    )


MODELS = {
    "dim_product": Model(lambda star: dimensions.dim_product(star["stg_products"])),
    "dim_channel": Model(lambda star: dimensions.dim_channel(star.spark)),
    "dim_date": Model(lambda star: dimensions.dim_date(star["stg_orders"])),
    "fct_orders": Model(
        _build_sales_lines,
        finish=facts.with_key_and_amounts,
        by_month_of="order_date",
        then_by=("order_id",),
        whole_rows=_build_full_sales_lines,
    ),
    "fct_inventory_snapshot": Model(
        lambda star: facts.fct_inventory_snapshot(
            star["stg_inventory"], star["dim_product"]
        ),
        by_month_of="snapshot_date",
        then_by=("sku", "snapshot_date"),
    ),
    "mart_sku_velocity": Model(_build_sku_velocity),
    "mart_channel_performance": Model(_build_channel_performance),
}

# Models in a layer depend only on earlier layers, so they can be built concurrently.
LAYERS = (
    ("dim_product", "dim_channel"),
    ("dim_date", "fct_orders", "fct_inventory_snapshot"),
    ("mart_sku_velocity", "mart_channel_performance"),
)

TABLE_NAMES = (*ENTITIES, *STAGING_MODELS, *MODELS, CATEGORIES)


class Star:
    """Resolves ``star[name]`` to a cleaned entity (e.g. ``orders``), staging model, model or the accepted categories.

    Reports and checks take a ``Star``, so the same code runs on a built warehouse, where it only scans tables,
    and directly on extracts, where it computes only the tables and columns it needs. ``stored`` maps the name of each
    table that need not be computed to its reader function.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: Callable[[str], DataFrame],
        categories: Callable[[], DataFrame],
        lead_time_days: int = LEAD_TIME_DAYS,
        stored: Mapping[str, Callable[[], DataFrame]] | None = None,
    ) -> None:
        self.spark = spark
        self.raw = raw
        self.lead_time_days = validate_lead_time(lead_time_days)
        self._stored = {CATEGORIES: categories, **(stored or {})}
        self._plans: dict[str, DataFrame] = {}
        self._copies: dict[str, DataFrame] = {}

    @classmethod
    def over_extracts(
        cls, spark: SparkSession, data_dir: str, lead_time_days: int = LEAD_TIME_DAYS
    ) -> Star:
        """Create a star schema over the extracts in ``data_dir``, with no tables stored yet."""
        return cls(
            spark,
            lambda entity: read_raw(spark, data_dir, entity),
            lambda: read_categories(spark, data_dir),
            lead_time_days,
        )

    @classmethod
    def in_warehouse(
        cls, warehouse: Warehouse, lead_time_days: int = LEAD_TIME_DAYS
    ) -> Star:
        """Create a star schema backed by the warehouse tables that the daily refresh writes."""
        readers = {
            name: partial(warehouse.partitioned_table, name)
            for name in (*ENTITIES, *MODELS)
        }
        return cls(
            warehouse.spark,
            warehouse.lake.raw,
            warehouse.lake.categories,
            lead_time_days,
            readers,
        )

    def with_lead_time(self, days: int) -> Star:
        """Return a star schema with the given lead time, recomputing the velocity mart if the lead time differs."""
        if days == self.lead_time_days:
            return self
        readers = {
            name: reader
            for name, reader in self._stored.items()
            if name != "mart_sku_velocity"
        }
        return Star(self.spark, self.raw, self._stored[CATEGORIES], days, readers)

    def as_of(self, timestamp: datetime) -> Star:
        """Return a point-in-time star schema computed from the raw rows extracted at or before ``timestamp``."""
        if timestamp.tzinfo is None:
            raise ValueError(
                f"{timestamp} is not an instant, because it has no time zone"
            )

        def read_raw_as_of(entity: str) -> DataFrame:
            return self.raw(entity).filter(col("_extracted_at") <= timestamp)

        return Star(
            self.spark, read_raw_as_of, self._stored[CATEGORIES], self.lead_time_days
        )

    def during(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> Star:
        """Filter the facts to an inclusive date range and recompute the marts. Stored facts use partition pruning."""

        def read_date_range(name: str) -> DataFrame:
            df = self._stored[name]() if name in self._stored else self[name]
            for bound, compare in ((first_day, operator.ge), (last_day, operator.le)):
                if bound:
                    df = df.filter(compare(col(MODELS[name].by_month_of), bound))
                if bound and MONTH_PARTITION in df.columns:
                    df = df.filter(compare(col(MONTH_PARTITION), bound.replace(day=1)))
            return df

        readers = {
            name: reader
            for name, reader in self._stored.items()
            if name not in LAYERS[-1]
        }
        readers |= {
            name: partial(read_date_range, name)
            for name, model in MODELS.items()
            if model.by_month_of
        }
        return Star(
            self.spark, self.raw, self._stored[CATEGORIES], self.lead_time_days, readers
        )

    def in_bulk(self, *entities: str) -> Star:
        """Return a star schema that uses ``clean_in_bulk`` for any of the given entities that are not stored."""
        star = Star(
            self.spark,
            self.raw,
            self._stored[CATEGORIES],
            self.lead_time_days,
            self._stored,
        )
        star._plans = {
            name: RULES[name].clean_in_bulk(self.raw(name))
            for name in entities
            if not self.is_stored(name)
        }
        return star

    def __getitem__(self, name: str) -> DataFrame:
        """Return the named table for a plan that reads it once."""
        if name not in TABLE_NAMES:
            raise LookupError(
                f"there is no table named {name!r}; choose from {', '.join(TABLE_NAMES)}"
            )
        if name in self._stored:
            return self._stored[name]().drop(MONTH_PARTITION)
        if name in STAGING_MODELS:
            return STAGING_MODELS[name](self[STAGING_MODELS[name].entity])
        if name not in self._plans:
            self._plans[name] = (
                RULES[name].clean(self.raw(name))
                if name in RULES
                else MODELS[name].plan(self)
            )
        return self._plans[name]

    def is_stored(self, name: str) -> bool:
        """Return whether the table is read from storage rather than computed."""
        return name in self._stored

    def reusable(self, name: str, *columns: str) -> DataFrame:
        """Select columns for a plan that reads them repeatedly, eagerly materializing them once if not stored."""
        if name in self._stored:
            return self[name].select(*columns)
        if not self._is_copied(name, columns):
            self._copies[name] = materialize(self[name].select(*columns))
        return self._copies[name].select(*columns)

    def daily_sales(self, *measures: str, by: Sequence[str] = ()) -> DataFrame:
        """Return ``reusable`` sales for a plan that only sums ``measures`` by ``sku``, ``order_date`` and ``by``.

        If the sales must be computed, they are pre-aggregated to that grain before being materialized.
        """
        group_keys = ("sku", "order_date", *by)
        if "fct_orders" in self._stored or self._is_copied(
            "fct_orders", (*group_keys, *measures)
        ):
            return self.reusable("fct_orders", *group_keys, *measures)
        return materialize(
            self["fct_orders"]
            .groupBy(*group_keys)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )

    def order_contents(self) -> DataFrame:
        """Return ``reusable`` ``order_id`` and ``sku`` sales columns for a plan that groups them by order.

        If the sales must be computed, they are materialized with their lines clustered by order.
        """
        columns = ("order_id", "sku")
        if not (self.is_stored("fct_orders") or self._is_copied("fct_orders", columns)):
            sales = _build_sales_lines(
                self.in_bulk("orders", "order_items"), sorted_ids=True, orders_last=True
            )
            self._copies["fct_orders"] = materialize(sales.select(*columns))
        return self.reusable("fct_orders", *columns)

    def current_stock(self) -> DataFrame:
        """Return the inventory fact for a plan that needs only each product's latest snapshot.

        If the fact must be computed, snapshots are reduced to the latest per product before the product join.
        """
        if self.is_stored("fct_inventory_snapshot"):
            return self["fct_inventory_snapshot"]
        return facts.fct_inventory_snapshot(
            marts.get_latest_stock(self["stg_inventory"]), self["dim_product"]
        )

    def _is_copied(self, name: str, columns: Sequence[str]) -> bool:
        return name in self._copies and set(columns) <= set(self._copies[name].columns)

    def store(
        self, warehouse: Warehouse, models: Collection[str] = MODELS
    ) -> dict[str, DataFrame]:
        """Write models to the warehouse in dependency order. Subsequent reads use the stored tables."""
        if unknown_models := sorted(set(models) - set(MODELS)):
            raise ValueError(
                f"unknown models {unknown_models}; choose from {', '.join(MODELS)}"
            )

        def build_model(name: str) -> DataFrame:
            table = MODELS[name].store(self, warehouse, name)
            self._stored[name] = partial(warehouse.partitioned_table, name)
            return table

        tables: dict[str, DataFrame] = {}
        for layer in LAYERS:
            tables |= run_concurrently(
                self.spark, (name for name in layer if name in models), build_model
            )
        return tables
