"""Submit independent Spark jobs concurrently, so that none waits on another's straggler tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_THREADS = 8


def run_concurrently(
    spark: SparkSession, fn: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``fn`` to each item in a thread pool and return the results in input order.

    All items are attempted before the first error is raised. The threads inherit the caller's job
    group, so cancelling the caller's jobs cancels theirs too.
    """
    with ThreadPoolExecutor(_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fn), item) for item in items
        ]
    return [future.result() for future in futures]
