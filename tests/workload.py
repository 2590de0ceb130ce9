"""Collect stage-level row count metrics from Spark's application status store."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def rows_handled(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows `read`, `shuffled` and `written` in the block, populated on exit."""
    sc = spark.sparkContext
    row_counts = Counter()
    job_group_id = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group_id)
    uncounted_tasks = sum(
        status_store.job(job_id).numCompletedTasks() for job_id in job_ids
    )
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        try:
            stage = status_store.lastStageAttempt(stage_id)
        except Py4JJavaError:
            # Long-running applications evict skipped stages first; those stages ran no tasks.
            continue
        uncounted_tasks -= stage.numCompleteTasks()
        row_counts["read"] += stage.inputRecords()
        row_counts["shuffled"] += stage.shuffleWriteRecords()
        row_counts["written"] += stage.outputRecords()
    assert uncounted_tasks <= 0, "a stage that ran was not counted"
