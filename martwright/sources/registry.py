"""Registry of source readers, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from martwright.sources.tables import read_extracts, read_parquet_dump

Reader = Callable[[SparkSession, str],]

SOURCES: dict[str, Reader] = {
    "extracts": read_extracts,
    "parquet": read_parquet_dump,
}


def register_source(name: str, reader: Reader) -> None:
    """Register a reader under ``name`` for all jobs. It takes a session and a path and returns an ``Extract``."""
    SOURCES[name.lower()] = reader


def get_source_reader(name: str) -> Reader:
    """Return the reader registered under ``name`` (case-insensitive)."""
    if name.lower() not in SOURCES:
        raise ValueError(
            f"there is no source named {name!r}; choose from {', '.join(sorted(SOURCES))}"
        )
    return SOURCES[name.lower()]
