"""Run independent Spark actions concurrently, so one job's straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    Actions inherit the caller's job group and scheduler pool. On the first failure or an interrupt, the remaining
    actions are cancelled. The error is re-raised only after they have stopped, so a retry never races with them.
    """
    sc = spark.sparkContext
    job_tag = f"crashlake-{uuid4().hex}"

    def run_with_job_tag(item: Item) -> Result:
        sc.addJobTag(job_tag)
        return action(item)

    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap once per item, because each wrapper holds a single mutable copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_job_tag), item)
            for item in items
        ]
        try:
            for future in wait(futures, return_when=FIRST_EXCEPTION).done:
                future.result()
        except BaseException:
            running = [future for future in futures if not future.cancel()]
            while wait(running, timeout=0.05).not_done:
                sc.cancelJobsWithTag(job_tag)
            raise
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return the results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
