"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, action: Callable[[str], Result], names: Sequence[str]
) -> dict[str, Result]:
    """Call ``action`` concurrently for each name, so that small jobs use the cores that large ones leave idle.

    Each call inherits the caller's job group, tags and context variables. If any call fails, the first
    error is raised after the running calls have finished.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = {
            name: pool.submit(copy_context().run, make_inheritable(action), name)
            for name in names
        }
        try:
            return {name: future.result() for name, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)
