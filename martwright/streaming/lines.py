"""Streaming jobs that read only order lines."""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from martwright.cleaning.rules import ORDER_ITEMS
from martwright.entities import LINEAGE_COLUMNS
from martwright.functions.amounts import ratio
from martwright.storage.keyed import KeyedTable
from martwright.storage.lake import CLEAN, QUARANTINE
from martwright.storage.versions import VERSION, Versions
from martwright.streaming.job import (
    StreamJob,
    create_batch_writer,
    create_upsert_writer,
)

MAX_INVALID_SHARE = Decimal("0.05")


def deduplicate_valid_lines(raw_lines: DataFrame) -> DataFrame:
    """Deduplicate a stream's valid lines across micro-batches, for output mode ``update``. State is never evicted.

    Streaming ``dropDuplicates`` shuffles every duplicate, so a hot key would overload one task. An aggregation
    combines duplicates before the shuffle. A line is new if all rows for its key share the same batch timestamp.
    """
    return (
        ORDER_ITEMS.valid(raw_lines)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*ORDER_ITEMS.key)
        .agg(
            F.max("discount_pct").alias("discount_pct"),
            *(expr(sql).alias(name) for name, sql in ORDER_ITEMS.derived.items()),
            F.min("_extracted_at").alias("_extracted_at"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )


class LineCleaning(StreamJob):
    """Appends new valid lines to a clean table and invalid rows to a quarantine table, both exactly once."""

    name = "clean_order_items"

    @cached_property
    def _new_lines(self) -> DataFrame:
        return deduplicate_valid_lines(self.raw_stream("order_items"))

    @cached_property
    def _batches(self) -> Versions:
        return Versions(self.spark, self.path(CLEAN), self._new_lines.schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        invalid_df = ORDER_ITEMS.quarantined(self.raw_stream("order_items"))
        return {
            CLEAN: create_batch_writer(self._new_lines, self._append).outputMode(
                "update"
            ),
            QUARANTINE: invalid_df.writeStream.format("parquet").option(
                "path", self.path(QUARANTINE)
            ),
        }

    def _append(self, new_lines: DataFrame, batch_id: int) -> None:
        if self._batches.is_committed(batch_id):
            # This batch was written before a restart, but Spark must still consume it to commit the state store.
            new_lines.write.format("noop").mode("append").save()
        else:
            self._batches.write(batch_id, new_lines)

    def result(self) -> DataFrame:
        """Return the clean order lines."""
        return self._batches.read(self._batches.numbers()).drop(
            VERSION, "_extracted_at"
        )


def extract_quality(
    raw_lines: DataFrame, max_invalid_share: Decimal = MAX_INVALID_SHARE
) -> DataFrame:
    """Count each extract's invalid lines by rule and check the invalid share. Accepts batch or streaming input."""
    checked_columns = {
        "null_sku": "sku",
        "bad_quantity": "quantity",
        "bad_price": "unit_price",
    }
    counts = (
        ORDER_ITEMS.typed(raw_lines)
        .groupBy(*LINEAGE_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(~ORDER_ITEMS.is_usable(column)).alias(metric)
                for metric, column in checked_columns.items()
            ),
            count_if(~ORDER_ITEMS.is_valid()).alias("invalid"),
        )
    )
    threshold = col("row_count") * lit(max_invalid_share)
    return counts.withColumns(
        {
            "invalid_share": ratio("invalid", "row_count"),
            "passed": col("invalid") <= threshold,
        }
    )


class ExtractQuality(StreamJob):
    """Updates ``extract_quality`` incrementally, so a bad extract is flagged while it is still being ingested."""

    name = "extract_quality"

    @cached_property
    def _counts(self) -> DataFrame:
        return extract_quality(self.raw_stream("order_items"))

    @cached_property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path("extracts"), LINEAGE_COLUMNS, self._counts.schema
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"extracts": create_upsert_writer(self._table, self._counts)}

    def result(self) -> DataFrame:
        """Return the data quality metrics for each extract."""
        return self._table.read()
