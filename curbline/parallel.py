"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs in a thread pool so that a small job does not leave the cluster idle.

    Returns results in submission order. If a job fails, its exception is raised after all finish.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        wrap_thread_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_thread_target(job)) for job in jobs
        ]
    return [future.result() for future in futures]
