"""Submit independent Spark jobs concurrently, so that a small table does not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Outcome]
) -> dict[Item, Outcome]:
    """Run ``func`` on each item concurrently in the caller's job group. Errors are raised after all calls finish."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
