"""Helpers for creating, querying, combining and converting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from string import Formatter
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType


class Tables(Protocol):
    """A lookup from table name to DataFrame, such as a dictionary or a ``Star``."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def query_tables(tables: Tables, query: str) -> DataFrame:
    """Run a Spark SQL query with table names in braces, as in ``SELECT sku FROM {dim_product}``.

    The query is wrapped in a subquery, so it is read-only. Escape a literal brace by doubling it.
    """
    referenced_tables = {
        name: tables[name] for _, name, _, _ in Formatter().parse(query) if name
    }
    if not referenced_tables:
        raise ValueError(
            "the query names no table; write table names in braces, like {fct_orders}"
        )
    spark = next(iter(referenced_tables.values())).sparkSession
    return spark.sql(
        f"SELECT * FROM (\n{query.rstrip().removesuffix(';')}\n)", **referenced_tables
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the type that dashboards and notebooks expect."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        df.withColumns({name: col(name).cast("double") for name in decimal_columns})
        if decimal_columns
        else df
    )


def aggregate_as_scalar(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery that any other plan can use like a constant."""
    return df.agg(agg_expr).scalar()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives it a known size and avoids a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    result, *remaining_dfs = dfs
    for df in remaining_dfs:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
