"""An incremental suffix index based on the logarithmic method of Bentley and Saxe (1980).

Each batch gets a suffix array, which is merge-scanned against the existing levels. Two levels with the same number of
batches are merged, so n batches produce about log n levels and each suffix is rewritten about log n times.

The arrays are sparse (Grabowski and Raniszewski, 2017). In every window of ``min_length`` bytes, one position, the
minimizer, is selected based only on content. Only suffixes that start at a minimizer are indexed: one in 35 for
100-byte windows. Identical windows have the same minimizer, so no long match is missed. Suffixes are sorted by their
first ``sort_prefix_length`` bytes. Those that share this prefix are match *seeds*, which ``suffix_dedup`` extends
against the document texts.

Each level is a bucketed, sorted table, so a suffix is shuffled only once; scans and merges run bucket by bucket.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, inline, lag, lead, struct, xxhash64

from martwright.llm.tasks import map_batches, encode_utf8
from martwright.operators.frames import create_small_df, union_by_name
from martwright.operators.joins import lookup_join
from martwright.session import overridden, get_shuffle_partitions
from martwright.storage import files

MIN_LENGTH = 100

# ``echo`` numbers the occurrences of a prefix within an input slice. It salts the bucket key to spread hot prefixes.
_SUFFIX_SCHEMA = "prefix binary, echo int, doc_id long, offset int, is_seed boolean"
_LEVEL_SCHEMA = f"{_SUFFIX_SCHEMA}, is_first boolean"
_SEED_SCHEMA = "prefix_hash long, doc_id long, offset int"
_SORT_COLUMNS = ["prefix", "echo"]

_MAX_BUCKETS = 100_000
_HEAD_BYTES = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_POSITION_BITS = 16
_WINDOW_BATCH_SIZE = 2 ** (_POSITION_BITS - 1)

_SPARK_CONF = {
    # Use the stored sort order so that the sort-merge join streams both sides without re-sorting.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Shuffle files are no longer needed once a level has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def sort_prefix_length(min_length: int) -> int:
    """Return the length in bytes of the suffix sort key. Longer keys give fewer false seeds but a denser index."""
    return max(_HEAD_BYTES, min(32, min_length // 3))


def select_minimizers(
    data: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizer positions in ascending order and the start of the first window that selects each.

    A position is a candidate only if its sort prefix lies entirely within the window.
    """
    prefix_length = sort_prefix_length(min_length)
    num_candidates = min_length - prefix_length + 1
    minimizers = [np.empty((2, 0), np.int64)]
    for chunk_start in range(0, len(data) - min_length + 1, _WINDOW_BATCH_SIZE):
        chunk = data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + min_length - 1]
        heads = np.ndarray(len(chunk) - prefix_length + 1, "<u8", chunk, strides=(1,))
        hashes = (heads * _GOLDEN_RATIO >> (32 + _POSITION_BITS)).astype(np.uint32)
        minima = hashes << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint32)
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        changes = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
        minimizers.append(
            chunk_start
            + np.array([minima[changes] % 2**_POSITION_BITS, changes], np.int64)
        )
    positions, window_starts = np.concatenate(minimizers, axis=1)
    is_new = np.diff(positions, prepend=-1) > 0
    return positions[is_new], window_starts[is_new]


def _build_sorted_suffixes(batch: pa.RecordBatch, min_length: int) -> Iterator[tuple]:
    """Build the sparse suffix array for one slice of documents."""
    prefix_length = sort_prefix_length(min_length)
    texts = batch["data"].to_pylist()
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64)
    ends = sizes.cumsum()
    starts, _ = select_minimizers(data, min_length)
    doc_indices = ends.searchsorted(starts, "right")
    is_valid = (starts + prefix_length <= ends[doc_indices]) & (
        sizes[doc_indices] >= min_length
    )
    if not is_valid.any():
        return
    starts = starts[is_valid]
    doc_indices = doc_indices[is_valid]
    prefixes = (
        sliding_window_view(data, prefix_length)[starts]
        .view(f"S{prefix_length}")
        .ravel()
    )
    order = prefixes.argsort(kind="stable")
    prefixes = prefixes[order]
    starts = starts[order]
    doc_indices = doc_indices[order]
    ranks = np.arange(len(order), dtype=np.int32)
    is_duplicate = np.append(False, prefixes[1:] == prefixes[:-1])
    yield (
        pa.Array.from_buffers(
            pa.binary(prefix_length), len(order), [None, pa.py_buffer(prefixes)]
        ).cast(pa.binary()),
        ranks - np.maximum.accumulate(np.where(is_duplicate, 0, ranks)),
        batch["doc_id"].take(doc_indices),
        starts - (ends - sizes)[doc_indices],
        is_duplicate | np.roll(is_duplicate, -1),
    )


def build_suffix_array(docs: DataFrame, min_length: int, buckets: int) -> DataFrame:
    """Build the sparse suffix array of the documents, sorted within buckets.

    ``is_seed`` marks suffixes that share their prefix with another, and ``is_first`` marks one suffix per prefix.
    """
    texts = docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("data"))
    sorted_runs = map_batches(
        texts, partial(_build_sorted_suffixes, min_length=min_length), _SUFFIX_SCHEMA
    )
    window_spec = Window.partitionBy(*_SORT_COLUMNS).orderBy("doc_id", "offset")
    has_previous, has_next = (
        window_func("offset").over(window_spec).isNotNull()
        for window_func in (lag, lead)
    )
    return sorted_runs.repartition(buckets, *_SORT_COLUMNS).withColumns(
        {
            "is_seed": col("is_seed") | has_previous | has_next,
            "is_first": (col("echo") == 0) & ~has_previous,
        }
    )


def merge_scan(new_level: DataFrame, old_level: DataFrame) -> DataFrame:
    """Merge-join two levels on prefix and return the matching suffixes from both sides.

    Only one suffix per prefix is joined from each level, because any others with that prefix are already seeds.
    """
    newer = new_level.filter("is_first").alias("new")
    older = old_level.filter("is_first").alias("old")
    positions = array(
        struct("new.doc_id", "new.offset"), struct("old.doc_id", "old.offset")
    )
    return newer.join(older.hint("merge"), _SORT_COLUMNS).select(
        "prefix", inline(positions)
    )


class SuffixIndex:
    """A single-writer suffix index stored in a folder. An existing index keeps the ``min_length`` it was built with.

    Each ``add`` writes to a new subfolder and commits it by publishing a manifest. Stored files are never modified or
    deleted, so an interrupted ``add`` can safely be retried, even from a later session.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_length: int = MIN_LENGTH
    ) -> None:
        if not _HEAD_BYTES <= min_length <= _WINDOW_BATCH_SIZE:
            raise ValueError(
                f"min_length must lie between {_HEAD_BYTES} and {_WINDOW_BATCH_SIZE}, not {min_length}"
            )
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)
        manifests = files.glob_paths(spark, self._folder, "manifest-*.json")
        buckets = min(get_shuffle_partitions(spark), _MAX_BUCKETS)
        initial_manifest = {
            "min_length": min_length,
            "buckets": buckets,
            "levels": [],
            "subfolders": [],
        }
        manifest = (
            files.read_json(spark, manifests[-1]) if manifests else initial_manifest
        )
        self.min_length: int = manifest["min_length"]
        self._buckets: int = manifest["buckets"]
        self._subfolders: list[str] = manifest["subfolders"]
        self.levels = [range(*bounds) for bounds in manifest["levels"]]

    @property
    def batches(self) -> int:
        """The number of batches added so far. Each entry in ``levels`` is a range of batch numbers."""
        return sum(map(len, self.levels))

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents and record its seeds. Document ids must be new, unique and non-null."""
        batch = range(self.batches, self.batches + 1)
        self._subfolders[batch.start :] = [f"batch-{batch.start}-{uuid.uuid4().hex}"]
        with overridden(self._spark, _SPARK_CONF), ExitStack() as stack:
            levels = self._merge_equal_levels()
            self._store(batch, build_suffix_array(docs, self.min_length, self._buckets))
            new_level, *old_levels = (
                stack.enter_context(self._open(level)) for level in [batch, *levels]
            )
            intra_batch_seeds = new_level.filter("is_seed").select(
                "prefix", "doc_id", "offset"
            )
            seeds = union_by_name(
                [
                    intra_batch_seeds,
                    *(merge_scan(new_level, level) for level in old_levels),
                ]
            )
            seeds = seeds.select(
                xxhash64("prefix").alias("prefix_hash"), "doc_id", "offset"
            )
            seeds.write.parquet(self._seed_folder(batch.start))
        levels.append(batch)
        bounds = [(level.start, level.stop) for level in levels]
        storage_layout = {"levels": bounds, "subfolders": self._subfolders}
        manifest = {
            "min_length": self.min_length,
            "buckets": self._buckets,
            **storage_layout,
        }
        files.write_json_atomic(
            self._spark,
            files.join(self._folder, f"manifest-{batch.start:09}.json"),
            manifest,
        )
        self.levels = levels

    def seeds(self, since: int = 0) -> DataFrame:
        """Return the seeds on both sides of all matches involving batch ``since`` or later. May contain duplicates."""
        seeds = self._seeds_from(0)
        if since == 0:
            return seeds
        return lookup_join(
            seeds,
            self._seeds_from(since).select("prefix_hash").distinct(),
            "prefix_hash",
            "left_semi",
        )

    def _merge_equal_levels(self) -> list[range]:
        """Merge levels with equal batch counts. Deferred until the next batch, so the final batch avoids the cost."""
        levels = list(self.levels)
        while len(levels) > 1 and len(levels[-1]) == len(levels[-2]):
            merged = range(levels[-2].start, levels[-1].stop)
            with self._open(levels[-2]) as older, self._open(levels[-1]) as newer:
                self._store(merged, older.unionByName(newer).filter("is_first"))
            levels[-2:] = [merged]
        return levels

    def _store(self, level: range, suffixes: DataFrame) -> None:
        # Parquet v2 delta-encodes the prefixes, storing only the bytes that differ from the previous value.
        options = {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
        }
        writer = suffixes.write.format("parquet").options(
            path=self._level_folder(level), **options
        )
        with self._table_name() as name:
            writer.bucketBy(self._buckets, *_SORT_COLUMNS).sortBy(
                *_SORT_COLUMNS
            ).saveAsTable(name)

    @contextmanager
    def _open(self, level: range) -> Iterator[DataFrame]:
        key = ", ".join(_SORT_COLUMNS)
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_LEVEL_SCHEMA}) USING parquet "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self._buckets} BUCKETS LOCATION {{folder}}",
                folder=self._level_folder(level),
            )
            yield self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark tracks bucketing only in its catalog. The table is external, so dropping it leaves the files in place.
        """
        name = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _seeds_from(self, first: int) -> DataFrame:
        folders = [
            self._seed_folder(batch_number)
            for batch_number in range(first, self.batches)
        ]
        return (
            self._spark.read.schema(_SEED_SCHEMA).parquet(*folders)
            if folders
            else create_small_df(self._spark, [], _SEED_SCHEMA)
        )

    def _level_folder(self, level: range) -> str:
        """Return the path of a level. A merged level is stored in the subfolder of the batch that follows it."""
        batch_number = level.start if len(level) == 1 else level.stop
        return files.join(
            self._folder,
            self._subfolders[batch_number],
            f"level-{level.start}-{level.stop}",
        )

    def _seed_folder(self, batch: int) -> str:
        return files.join(self._folder, self._subfolders[batch], "seeds")
