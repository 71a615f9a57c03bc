"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Capped because each running action holds threads, query plans and task code in the submitting process.
MAX_CONCURRENT_ACTIONS = 8

# Maximum number of actions the current thread may run concurrently.
_concurrency_limit = ContextVar("allowance", default=MAX_CONCURRENT_ACTIONS)

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Call `action` for each name in a thread pool and return the results keyed by name.

    Waits for all actions to finish before returning or raising the first failure. Actions inherit the caller's job
    group and tags, so cancelling the caller cancels them too. Nested `run_concurrently` calls split the caller's
    concurrency limit, so at most `MAX_CONCURRENT_ACTIONS` run at once regardless of nesting depth.
    """
    names, limit = list(names), _concurrency_limit.get()
    n_threads = max(1, min(limit, len(names)))
    with ThreadPoolExecutor(
        n_threads, initializer=_concurrency_limit.set, initargs=(limit // n_threads,)
    ) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
