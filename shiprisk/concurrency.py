"""Submit independent Spark actions concurrently to improve executor utilization."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

DEFAULT_PARALLELISM = 8


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = DEFAULT_PARALLELISM,
) -> dict[Item, Result]:
    """Call ``action`` on each item, at most ``parallelism`` at a time, and return the results keyed by item.

    The calls inherit the caller's job group, scheduler pool and scratch scope. If one fails, its exception is
    propagated and pending calls are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers=parallelism)
    try:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run distinct actions concurrently and return their results in input order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())
