"""Run Python inside Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import gc
import io
import json
import re
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.storage import files, scratch

# Processing a text takes many times its size in memory, so batches are sliced down to this size or to a single row.
SLICE_BYTES = 2**21

# Matches year-month interval types in schema JSON. Spark cannot send them to Python, so they are cast to strings.
_YEAR_MONTH_INTERVAL_TYPE = re.compile(
    r'(?<=[tT]ype":)"interval (?:year|month)[a-z ]*"'
)

_PACKAGE = __name__.partition(".")[0]
_contexts_with_library: WeakSet[SparkContext] = WeakSet()

# Per-worker caches of the objects returned by ``get_or_build`` during the previous and current batches.
_previous_batch_cache: dict[tuple, Any] = {}
_current_batch_cache: dict[tuple, Any] = {}

# Takes a batch and yields any number of results, each a sequence of columns.
BatchFunction = Callable[[pa.RecordBatch], Iterable[Iterable[Any]]]


class MemoCache(dict):
    """A memoization cache for a single-argument function. It is cleared when full, so a hit is just a dict lookup."""

    def __init__(self, function: Callable[[Any], Any], capacity: int) -> None:
        super().__init__()
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self._capacity:
            self.clear()
        result = self[key] = self._function(key)
        return result


def get_or_build(factory: Callable[..., Any], *args: Hashable) -> Any:
    """Return ``factory(*args)``, cached on the worker across tasks until a batch finishes without requesting it."""
    key = factory, args
    if key not in _current_batch_cache:
        _current_batch_cache[key] = (
            _previous_batch_cache.pop(key)
            if key in _previous_batch_cache
            else factory(*args)
        )
    return _current_batch_cache[key]


def evict_unused_cache_entries() -> None:
    """Evict entries the current batch did not use. Workers are reused and would otherwise stay at peak memory usage."""
    if _previous_batch_cache:
        _previous_batch_cache.clear()
        # An object and a ``MemoCache`` of one of its methods form a reference cycle.
        gc.collect()
    _previous_batch_cache.update(_current_batch_cache)
    _current_batch_cache.clear()
    pa.default_memory_pool().release_unused()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on every executor, including those that join later."""
    if spark.sparkContext in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    path = files.join(
        scratch.create_scratch_folder(spark, "code"),
        f"{_PACKAGE}-{uuid.uuid4().hex}.zip",
    )
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)


def _iter_module_sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def encode_utf8(text_col: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def decode_strings(column: pa.Array) -> list[str]:
    """Decode an Arrow column to strings, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [
        (data or b"").decode(errors="replace")
        for data in column.cast(pa.large_binary()).to_pylist()
    ]


def map_batches(
    df: DataFrame, func: BatchFunction, schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to Arrow batches of bounded size, without a shuffle."""
    return _map_in_arrow(df, _slice_batches, func, schema)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: BatchFunction,
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by ``key_cols``, which must not contain nulls.

    The caller must bound the group size. Unlike ``applyInArrow``, this handles thousands of small groups per call.
    """
    sorted_df = df.repartition(*key_cols).sortWithinPartitions(*key_cols)
    return _map_in_arrow(
        sorted_df, lambda batches: _rebatch_by_group(batches, key_cols), func, schema
    )


def map_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns plus those that ``func`` derives from batches of ``input_cols``.

    Derived columns replace ``keep`` columns of the same name.
    """
    derived_schema = StructType.fromDDL(schema)
    passthrough_schema = df.select(*keep).drop(*derived_schema.names).schema
    input_df = df.select(
        *(
            col(name).alias(f"_{i}")
            for i, name in enumerate([*passthrough_schema.names, *input_cols])
        )
    )

    def process_batch(batch: pa.RecordBatch) -> Iterator[list]:
        yield [
            *batch.columns[: len(passthrough_schema)],
            *func(*batch.columns[len(passthrough_schema) :]),
        ]

    return map_batches(
        input_df, process_batch, StructType([*passthrough_schema, *derived_schema])
    )


def map_texts(
    df: DataFrame,
    text_col: str,
    func: Callable[[str], Sequence[Any]],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Like ``map_columns``, but ``func`` takes a single text and returns one value per derived column."""
    return map_columns(
        df,
        [text_col],
        lambda texts: zip(*map(func, decode_strings(texts))),
        schema,
        keep,
    )


def filter_texts(
    df: DataFrame, text_col: str, predicate: Callable[[str], bool]
) -> DataFrame:
    """Filter rows by a text predicate. Rows stream through Python, whereas a UDF would buffer them in the JVM."""

    def filter_batch(batch: pa.RecordBatch) -> Iterator[list]:
        yield batch.filter(
            list(map(predicate, decode_strings(batch["row"].field(text_col))))
        ).columns

    nullable_schema = df.schema.toNullable()
    transport_schema = StructType.fromJson(
        json.loads(_YEAR_MONTH_INTERVAL_TYPE.sub('"string"', nullable_schema.json()))
    )
    packed_df = df.select(struct("*").cast(transport_schema).alias("row"))
    return (
        map_batches(packed_df, filter_batch, packed_df.schema)
        .select(col("row").cast(nullable_schema).alias("row"))
        .select("row.*")
    )


def _map_in_arrow(
    df: DataFrame, rebatch: Callable, func: BatchFunction, schema: str | StructType
) -> DataFrame:
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batch for batch in batches if batch.num_rows):
            for columns in func(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)
            evict_unused_cache_entries()

    return df.mapInArrow(process_partition, spark_schema)


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.nbytes <= SLICE_BYTES or batch.num_rows == 1:
            yield batch
        else:
            yield from _slice_batches(
                [batch[: batch.num_rows // 2], batch[batch.num_rows // 2 :]]
            )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        columns = (batch[name].to_numpy(zero_copy_only=False) for name in key_cols)
        last_group_start = int(
            np.logical_and.reduce([values == values[-1] for values in columns]).argmax()
        )
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending
