"""Utilities for marker and small metadata files, using the same Hadoop file systems that Spark writes data to."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Unlike the default Snappy codec, zstd also compresses non-repeating strings, such as IDs and hexadecimal keys.
CODEC = "zstd"

# Parquet v2 uses delta encoding, but only for columns that are not dictionary-encoded. The cardinality of order IDs
# and timestamps is too high to benefit from a dictionary.
PARQUET_OPTIONS = {
    "compression": CODEC,
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#order_id": "false",
    "parquet.enable.dictionary#order_ts": "false",
}


def join(root: str, *parts: str) -> str:
    """Join path segments onto ``root``, preserving URI schemes such as ``s3a://``."""
    return "/".join([str(root).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, join(escape_glob(folder), pattern))
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON file atomically by renaming a temporary file. ``path`` must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = join(hadoop_path.getParent().toString(), f".draft-{uuid.uuid4().hex}")
    write_json(spark, temp_path, content)
    if not fs.rename(resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not publish {path}")
