"""Tables and views registered in the session catalog and backed by lake storage."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.functions.dates import month_start
from martwright.storage import files
from martwright.storage.lake import Lake

MONTH_PARTITION = "month_start"
_TABLE_DEFINITION_FILE = ".table.json"
_FORMAT_OPTIONS = {
    "parquet": files.PARQUET_OPTIONS,
    "orc": {"compression": files.CODEC},
}


def sort_partitions_by_month(
    df: DataFrame, date_col: str, *sort_cols: str
) -> DataFrame:
    """Sort each partition by month without a shuffle, so each task writes one file per month in its partition."""
    return df.sortWithinPartitions(month_start(date_col), *sort_cols)


class Warehouse:
    """A catalog schema of external tables in a file format that supports partitioning, such as Parquet or ORC.

    Each table's definition is written to its folder after the data. This lets a later session re-register the table
    without a persistent metastore, and prevents partially written tables from being registered. Registration is cached
    per instance, so long-running readers need a new ``Warehouse`` to see later writes from other processes.
    """

    def __init__(
        self,
        lake: Lake,
        schema: str | None = None,
        catalog: str | None = None,
        table_format: str = "parquet",
        run: int | None = None,
    ) -> None:
        self.lake = lake
        self.spark = lake.spark
        self.schema = (
            schema
            or f"martwright_{hashlib.sha256(lake.root.encode()).hexdigest()[:12]}"
        )
        self.run = run
        self._catalog = catalog
        self._format = table_format
        self._registered: set[str] = set()
        for name in filter(None, (self.schema, catalog, table_format)):
            if not re.fullmatch(r"\w+", name, re.ASCII):
                raise ValueError(
                    f"a name may hold only letters, digits and underscores, not {name!r}"
                )
        target_schema = self.schema if run is None else f"{self.schema}_run{run}"
        self._namespace = ".".join(
            f"`{name}`" for name in (catalog, target_schema) if name
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._namespace} LOCATION {_quote_sql_string(self._folder())}"
        )

    @classmethod
    def at(
        cls, spark: SparkSession, lake_dir: str | None = None, schema: str | None = None
    ) -> Warehouse:
        """Return the warehouse for ``Lake.at(spark, lake_dir)``. The default schema name is unique per lake."""
        return cls(Lake.at(spark, lake_dir), schema)

    def of_run(self, run: int) -> Warehouse:
        """Return a warehouse for one refresh run, with a schema and folder isolated from the serving tables."""
        return Warehouse(self.lake, self.schema, self._catalog, self._format, run)

    def full_name(self, name: str) -> str:
        """Return the fully qualified SQL name of a table or view."""
        return f"{self._namespace}.`{name}`"

    def save(
        self, name: str, df: DataFrame, by_month_of: str | None = None
    ) -> DataFrame:
        """Create or replace a table and return it.

        To partition by month, set ``by_month_of`` to a date column and sort ``df`` with ``sort_partitions_by_month``.
        """
        partition_cols = [MONTH_PARTITION] if by_month_of else []
        if by_month_of:
            df = df.withColumn(MONTH_PARTITION, month_start(by_month_of))
        self._registered.discard(name)
        writer = (
            df.write.format(self._format).mode("overwrite").partitionBy(*partition_cols)
        )
        writer = writer.options(**_FORMAT_OPTIONS.get(self._format.lower(), {}))
        writer.options(
            path=self._folder(name), partitionOverwriteMode="static"
        ).saveAsTable(self.full_name(name))
        definition = {
            "schema": df.schema.jsonValue(),
            "partitions": partition_cols,
            "format": self._format,
        }
        files.write_json(
            self.spark, self._folder(name, _TABLE_DEFINITION_FILE), definition
        )
        self._registered.add(name)
        return self.table(name)

    def create_view(
        self,
        name: str,
        table: str,
        expressions: Sequence[str],
        source: Warehouse | None = None,
    ) -> None:
        """Create or replace a view that selects SQL expressions from a table in ``source`` or this warehouse."""
        query = f"SELECT {', '.join(expressions)} FROM {(source or self).registered_name(table)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")

    def table(self, name: str) -> DataFrame:
        """Read a table without its partition column."""
        return self.partitioned_table(name).drop(MONTH_PARTITION)

    def partitioned_table(self, name: str) -> DataFrame:
        """Read a table, including its partition column if it has one."""
        return self.spark.table(self.registered_name(name))

    def registered_name(self, name: str) -> str:
        """Register a stored table in the catalog if needed and return its ``full_name``."""
        self._register(name)
        return self.full_name(name)

    def _folder(self, *parts: str) -> str:
        return self.lake.path(
            "warehouse", *(() if self.run is None else (f"run-{self.run}",)), *parts
        )

    def _register(self, name: str) -> None:
        if name in self._registered:
            return
        if not files.exists(self.spark, self._folder(name, _TABLE_DEFINITION_FILE)):
            raise LookupError(f"table {name} has not been built in {self.lake.root}")
        definition = files.read_json(
            self.spark, self._folder(name, _TABLE_DEFINITION_FILE)
        )
        columns_ddl = StructType.fromJson(definition["schema"]).toNullable().toDDL()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(definition['partitions'])})"
            if definition["partitions"]
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(name)} ({columns_ddl}) "
            f"USING {definition.get('format', 'parquet')} {partition_clause} LOCATION {_quote_sql_string(self._folder(name))}"
        )
        if partition_clause:
            self.spark.sql(f"REPAIR TABLE {self.full_name(name)} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.full_name(name))
        self._registered.add(name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
