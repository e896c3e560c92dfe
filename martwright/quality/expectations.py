"""Define data quality expectations on named tables and count their violations.

An expectation is an aggregate over a *view* of the tables: the table itself, its value frequencies, or its orphaned
values. Expectations on the same view share one aggregation, so adding a check on a table does not add a scan. Keys
are pre-aggregated before they are compared or joined, so even a heavily skewed key contributes only one row per task
to the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from martwright.functions.amounts import total
from martwright.operators.frames import Tables, query_tables, union_by_name
from martwright.operators.joins import semi_join
from martwright.operators.sieve import split_duplicate_candidates

ERROR = "error"
WARN = "warn"

View = Callable[[Tables], DataFrame]

_OCCURRENCES = "_occurrences"


@dataclass(frozen=True)
class TableView:
    """A view that returns a table unchanged."""

    table: str

    def __call__(self, tables: Tables) -> DataFrame:
        return tables[self.table]


@dataclass(frozen=True)
class FrequencyView:
    """A view of the row count for each distinct combination of ``columns``."""

    table: str
    columns: tuple[str, ...]

    def __call__(self, tables: Tables) -> DataFrame:
        return (
            tables[self.table]
            .groupBy(*self.columns)
            .agg(count("*").alias(_OCCURRENCES))
        )


@dataclass(frozen=True)
class DuplicateCandidateView:
    """A ``FrequencyView`` restricted to duplicate keys and a few false positives.

    Key hashes are counted eagerly when the view is called. Only keys whose hash may be duplicated are shuffled. They
    are then counted exactly, so a hash collision is never reported as a duplicate.
    """

    table: str
    columns: tuple[str, ...]

    def __call__(self, tables: Tables) -> DataFrame:
        candidates_df, _ = split_duplicate_candidates(
            tables[self.table].select(*self.columns), self.columns, count_now=True
        )
        return FrequencyView(self.table, self.columns)({self.table: candidates_df})


@dataclass(frozen=True)
class OrphanView:
    """A view of the row count for each value, including null, that has no match in the parent column."""

    table: str
    column: str
    parent: str
    parent_column: str

    def __call__(self, tables: Tables) -> DataFrame:
        parent_keys_df = (
            tables[self.parent]
            .select(col(self.parent_column).alias(self.column))
            .distinct()
        )
        counts_df = FrequencyView(self.table, (self.column,))(tables)
        # Avoid an anti join: Spark may push it below the aggregation and shuffle every row on a possibly skewed key.
        joined_df = counts_df.join(
            parent_keys_df.withColumn("_has_parent", lit(True)), self.column, "left"
        )
        return joined_df.filter(col("_has_parent").isNull()).drop("_has_parent")


@dataclass(frozen=True)
class ViolationView:
    """A view with one row per violation, plus the failing ``column`` and, for record-level rows, their ``table``."""

    view: View
    column: str | None
    table: str | None = None


@dataclass(frozen=True, eq=False)
class Expectation:
    """A named rule that passes when the ``violations`` aggregate over ``view`` is 0.

    A failure with severity ``error`` fails the quality gate; one with severity ``warn`` is only reported. ``reads``
    lists the (table, column) pairs that the rule depends on. If it is omitted, the rule may read any of them.
    """

    name: str
    view: View
    violations: Column
    severity: str = ERROR
    detail: str = ""
    reads: Sequence[tuple[str, str]] | None = None
    offenders: ViolationView | None = None

    def __post_init__(self) -> None:
        if self.severity not in (ERROR, WARN):
            raise ValueError(
                f"the severity of {self.name!r} must be {ERROR!r} or {WARN!r}, not {self.severity!r}"
            )


def _filter_view(view: View, condition: Column) -> View:
    return lambda tables: view(tables).filter(condition)


def _build_row_expectation(
    table: str,
    column: str,
    constraint: str,
    is_violation: Column,
    severity: str,
    detail: str,
) -> Expectation:
    name = f"{table}.{column} {constraint}"
    violation_view = ViolationView(
        _filter_view(TableView(table), is_violation), column, table
    )
    return Expectation(
        name,
        TableView(table),
        count_if(is_violation),
        severity,
        detail,
        [(table, column)],
        violation_view,
    )


def _build_orphan_expectation(
    name: str, view: OrphanView, skip_null: bool, severity: str, detail: str
) -> Expectation:
    is_violation = col(view.column).isNotNull() if skip_null else lit(True)

    def get_orphan_records(tables: Tables) -> DataFrame:
        return semi_join(
            tables[view.table], view(tables).filter(is_violation).select(view.column)
        )

    reads = [(view.table, view.column), (view.parent, view.parent_column)]
    violation_view = ViolationView(get_orphan_records, view.column, view.table)
    return Expectation(
        name,
        view,
        total(_OCCURRENCES, where=is_violation),
        severity,
        detail,
        reads,
        violation_view,
    )


def row_count_at_least(table: str, min_rows: int, severity: str = ERROR) -> Expectation:
    """Report one violation if the table has fewer than ``min_rows`` rows, which usually means a truncated extract."""
    name = f"{table} row count >= {min_rows}"
    violation_count = (count("*") < min_rows).cast("long")
    violation_view = ViolationView(
        _filter_view(FrequencyView(table, ()), col(_OCCURRENCES) < min_rows),
        _OCCURRENCES,
    )
    return Expectation(
        name,
        TableView(table),
        violation_count,
        severity,
        "1 if rows are lacking",
        [],
        violation_view,
    )


def not_null(table: str, column: str, severity: str = ERROR) -> Expectation:
    """Count the rows where ``column`` is null."""
    return _build_row_expectation(
        table,
        column,
        "not null",
        col(column).isNull(),
        severity,
        "rows without a value",
    )


def positive(table: str, column: str, severity: str = ERROR) -> Expectation:
    """Count the rows where ``column`` is null, zero or negative."""
    is_violation = ~coalesce(col(column) > 0, lit(False))
    return _build_row_expectation(
        table,
        column,
        "> 0",
        is_violation,
        severity,
        "rows that are null, zero or negative",
    )


def in_range(
    table: str, column: str, min_value: float, max_value: float, severity: str = WARN
) -> Expectation:
    """Count the rows where ``column`` is outside the inclusive range. Nulls pass."""
    is_violation = ~col(column).between(min_value, max_value)
    return _build_row_expectation(
        table,
        column,
        f"in [{min_value}, {max_value}]",
        is_violation,
        severity,
        "rows outside the range",
    )


def in_set(
    table: str, column: str, allowed: Iterable, severity: str = ERROR
) -> Expectation:
    """Count the rows where ``column`` is not in ``allowed``. Nulls pass."""
    return _build_row_expectation(
        table,
        column,
        "in set",
        _is_not_in_set(column, allowed),
        severity,
        "rows with an unlisted value",
    )


def in_table(
    table: str,
    column: str,
    lookup_table: str,
    lookup_column: str,
    severity: str = ERROR,
) -> Expectation:
    """Like ``in_set``, but read the allowed values from a lookup table."""
    view = OrphanView(table, column, lookup_table, lookup_column)
    return _build_orphan_expectation(
        f"{table}.{column} in set", view, True, severity, "rows with an unlisted value"
    )


def unique(
    table: str,
    columns: Sequence[str],
    severity: str = ERROR,
    skip_null: bool = False,
    long_keys: bool = False,
) -> Expectation:
    """Count the keys that occur more than once. Nulls compare equal; set ``skip_null`` to ignore keys with nulls.

    ``long_keys`` gives the same count, but shuffles hashes instead of every full key at the cost of a second scan.
    """
    is_duplicate = col(_OCCURRENCES) > 1
    if skip_null:
        for column in columns:
            is_duplicate &= col(column).isNotNull()
    name = f"{table} unique on ({', '.join(columns)})"
    view = (DuplicateCandidateView if long_keys else FrequencyView)(
        table, tuple(columns)
    )
    reads = [(table, column) for column in columns]
    violation_view = ViolationView(
        _filter_view(view, is_duplicate), columns[0] if len(columns) == 1 else None
    )
    return Expectation(
        name,
        view,
        count_if(is_duplicate),
        severity,
        "keys that occur more than once",
        reads,
        violation_view,
    )


def foreign_key(
    table: str,
    column: str,
    parent_table: str,
    parent_column: str,
    severity: str = ERROR,
    skip_null: bool = False,
) -> Expectation:
    """Count the rows with no match in the parent column. Nulls are violations unless ``skip_null`` is set."""
    name = f"{table}.{column} -> {parent_table}.{parent_column}"
    view = OrphanView(table, column, parent_table, parent_column)
    return _build_orphan_expectation(
        name, view, skip_null, severity, "rows without a parent"
    )


def accepted_values(
    table: str, column: str, allowed: Iterable | str, severity: str = ERROR
) -> Expectation:
    """Count the distinct non-null values not in ``allowed``: a list, or the name of a table with the same column."""
    if isinstance(allowed, str):
        view = OrphanView(table, column, allowed, column)
        is_violation = col(column).isNotNull()
    else:
        view = FrequencyView(table, (column,))
        is_violation = _is_not_in_set(column, allowed)
    name = f"{table}.{column} accepted values"
    detail = "different values that are not listed"
    violation_view = ViolationView(_filter_view(view, is_violation), column)
    return Expectation(
        name,
        view,
        count_if(is_violation),
        severity,
        detail,
        [(table, column)],
        violation_view,
    )


def no_rows(
    name: str, get_violations: View, severity: str = ERROR, detail: str = ""
) -> Expectation:
    """Build a custom expectation that counts the rows returned by ``get_violations``."""
    return Expectation(name, get_violations, count("*"), severity, detail)


def sql_expectation(
    name: str, query: str, severity: str = ERROR, detail: str = ""
) -> Expectation:
    """Build a custom expectation from SQL with ``{table}`` placeholders that returns one column of violation counts."""

    def get_violation_counts(tables: Tables) -> DataFrame:
        return query_tables(tables, query).toDF(_OCCURRENCES)

    return Expectation(
        name, get_violation_counts, total(_OCCURRENCES), severity, detail
    )


def _is_not_in_set(column: str, allowed: Iterable) -> Column:
    return col(column).isNotNull() & ~col(column).isin(list(allowed))


def evaluate(suites: Mapping[str, Sequence[Expectation]], tables: Tables) -> DataFrame:
    """Return severity, violations, success and detail for each suite and expectation, as a single lazy plan."""
    results_by_view: dict[View, list[Column]] = {}
    for suite_name, expectations in suites.items():
        for expectation in expectations:
            result = struct(
                lit(suite_name).alias("suite"),
                lit(expectation.name).alias("expectation"),
                lit(expectation.severity).alias("severity"),
                expectation.violations.cast("long").alias("violations"),
                lit(expectation.detail).alias("detail"),
            )
            results_by_view.setdefault(expectation.view, []).append(result)
    if not results_by_view:
        raise ValueError("there are no expectations to evaluate")
    result_dfs = (
        view(tables).agg(array(*results).alias("results"))
        for view, results in results_by_view.items()
    )
    return (
        union_by_name(result_dfs)
        .select(inline("results"))
        .select(
            "suite",
            "expectation",
            "severity",
            "violations",
            (col("violations") == 0).alias("success"),
            "detail",
        )
    )
