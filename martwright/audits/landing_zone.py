"""Raw layer audits: rejected rows, conflicting duplicates and column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    length,
    lit,
    split,
    struct,
    when,
)

from martwright.cleaning.rules import INVENTORY, ORDERS, PRODUCTS, RULES, CleaningRule
from martwright.entities import LINEAGE_COLUMNS, SOURCE_COLUMNS
from martwright.functions.keys import distinct_sketch
from martwright.models.star import Star
from martwright.operators.frames import union_by_name
from martwright.operators.profile import profile_columns


def rejection_summary(star: Star) -> DataFrame:
    """Summarize rejected raw rows by entity, connector and reason. A row is counted under each of its reasons."""
    rejected_df = union_by_name(
        rule.quarantined(star.raw(entity)).select(
            lit(entity).alias("entity"), *LINEAGE_COLUMNS, "reasons"
        )
        for entity, rule in RULES.items()
    )
    return (
        rejected_df.withColumn("reason", explode(split("reasons", ",")))
        .groupBy("entity", "_source", "reason")
        .agg(
            count("*").alias("row_count"),
            F.min("_extracted_at").alias("first_extracted_at"),
            F.max("_extracted_at").alias("last_extracted_at"),
        )
    )


def duplicate_key_conflicts(star: Star) -> DataFrame:
    """Return keys with conflicting valid rows that deduplication must resolve, and the columns that differ."""
    return union_by_name(
        _find_key_conflicts(rule, star.raw(rule.entity))
        for rule in (PRODUCTS, ORDERS, INVENTORY)
    )


def _find_key_conflicts(rule: CleaningRule, raw_df: DataFrame) -> DataFrame:
    def has_conflict(column: str) -> Column:
        # Wrap the column in a struct so nulls are compared like any other value.
        return F.min(struct(column)) != F.max(struct(column))

    differing_columns = concat_ws(
        ",", *(when(has_conflict(name), name) for name in sorted(rule.attributes))
    )
    return (
        rule.valid(raw_df)
        .groupBy(*rule.key, *rule.attributes)
        .count()
        .groupBy(*rule.key)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            differing_columns.alias("differing_columns"),
        )
        .filter(col("versions") > 1)
        .select(
            lit(rule.entity).alias("entity"),
            concat_ws("|", *(col(name).cast("string") for name in rule.key)).alias(
                "record_key"
            ),
            "copies",
            "versions",
            "differing_columns",
        )
    )


def approx_column_profile(star: Star) -> DataFrame:
    """Profile each raw column: row, null and padded value counts, maximum length and approximate distinct count."""
    return union_by_name(
        profile_columns(
            star.raw(entity),
            columns,
            row_count=lambda _: count("*"),
            null_count=lambda value: count_if(value.isNull()),
            padded_count=lambda value: count_if(
                value.startswith(" ") | value.endswith(" ")
            ),
            max_length=lambda value: F.max(length(value)),
            approx_distinct=lambda value: hll_sketch_estimate(distinct_sketch(value)),
        ).select(lit(f"raw_{entity}").alias("table_name"), "*")
        for entity, columns in SOURCE_COLUMNS.items()
    )
