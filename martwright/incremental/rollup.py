"""Grouped sums over a keyed table, maintained incrementally from its changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.functions.amounts import total
from martwright.storage.keyed import KeyedTable
from martwright.storage.scratch import staged

ROW_COUNT = "row_count"


class Rollup:
    """An aggregate ``table`` with one row per source group: ``row_count`` and the ``sums``, cast to the given types.

    A changed row is retracted from its old group and added to its new one, so unchanged rows are never
    re-aggregated. The table uses its source's version numbers, so it can apply missed changes after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: KeyedTable,
        group: Sequence[str],
        sums: Mapping[str, str],
    ) -> None:
        self._source = source
        self._group = group
        self._types = {ROW_COUNT: "bigint", **sums}
        self.table = KeyedTable(
            spark, path, group, self._summed(self._added(source.read())).schema
        )

    def catch_up(self) -> None:
        """Update the table to the latest version of its source."""
        applied_version = self.table.version()
        source_version = self._source.version()
        if applied_version == source_version:
            return
        if applied_version < 0:
            self.table.upsert(
                source_version, self._summed(self._added(self._source.read()))
            )
            return
        preimage_df = self._source.read(
            applied_version, self._source.changed_keys(applied_version)
        )
        changes_df = self._added(self._source.upserted(applied_version)).unionByName(
            self._withdrawn(preimage_df)
        )
        with staged(self._summed(changes_df)) as deltas_df:
            existing_df = self.table.read(keys=deltas_df.select(*self._group))
            updated_df = self._summed(existing_df.unionByName(deltas_df))
            self.table.replace(
                source_version, existing_df, updated_df.filter(col(ROW_COUNT) > 0)
            )

    def _added(self, df: DataFrame) -> DataFrame:
        measures = (
            col(name).cast(data_type) for name, data_type in self._types.items()
        )
        return df.withColumn(ROW_COUNT, lit(1)).select(*self._group, *measures)

    def _withdrawn(self, df: DataFrame) -> DataFrame:
        return self._added(df).withColumns({name: -col(name) for name in self._types})

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._group).agg(
            *(
                total(name).cast(data_type).alias(name)
                for name, data_type in self._types.items()
            )
        )
