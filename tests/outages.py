"""Fault injection helpers for testing that jobs recover from worker loss."""

import random
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame, Row, SparkSession

_MAX_ATTEMPTS = 10


def collect_with_shuffle_loss(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> list[Row]:
    """Return the rows from a run in which shuffle file loss caused at least one stage retry."""
    tracker = spark.sparkContext.statusTracker()
    for _ in range(_MAX_ATTEMPTS):
        with _simulate_shuffle_loss(spark) as affected_job_ids:
            rows = build_df().collect()
        jobs = filter(None, map(tracker.getJobInfo, affected_job_ids))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        if any(stage and stage.currentAttemptId for stage in stages):
            return rows
    raise AssertionError("no outage made Spark repeat a stage")


@contextmanager
def _simulate_shuffle_loss(spark: SparkSession) -> Iterator[set[int]]:
    """Mark the worker holding the shuffle files as lost once per job; yield affected job IDs."""
    tracker = spark.sparkContext.statusTracker()
    context = spark._jsc.sc()
    host = context.env().blockManager().blockManagerId().host()
    stop_event, affected_job_ids = Event(), set()

    def inject_failures() -> None:
        while not stop_event.wait(random.uniform(0.01, 0.1)):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                context.dagScheduler().workerRemoved(
                    "worker", host, "made up for a test"
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
    future.result()
