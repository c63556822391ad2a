"""Helpers for choosing task counts and running Spark actions concurrently."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def task_count(num_rows: int, rows_per_task: int) -> int:
    """Return the task count for compute-heavy work that Spark would under-partition based on its size in bytes.

    Task size is fixed, so parallelism scales with the data and can saturate a cluster of any size.
    """
    return max(1, math.ceil(num_rows / rows_per_task))


def adaptive_task_count(
    num_rows: int, least_rows: int, most_rows: int, wave_size: int = 12
) -> int:
    """Return the task count for work with high per-task overhead.

    Once there is a full wave of tasks, they grow from ``least_rows`` to ``most_rows`` rows before another wave is
    added. The default ``wave_size`` of 12 divides evenly across common core counts.
    """
    return min(
        task_count(num_rows, least_rows),
        wave_size * task_count(num_rows, wave_size * most_rows),
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run ``action`` on each item in the caller's job group. Any failure is raised after all actions finish."""
    with ThreadPoolExecutor(at_once) as pool:
        # Each action needs its own copy of the caller's Spark local properties, because running a query mutates them.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
