"""Helpers for counting the Spark jobs and tasks that an action triggers."""

import uuid
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    result: Any
    jobs: int
    tasks: int


def measure_jobs(spark: SparkSession, action: Callable[[], Any]) -> JobMetrics:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = list(
        filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id)))
    )
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        ),
    )
    return JobMetrics(
        result, len(jobs), sum(stage.numCompletedTasks for stage in stages)
    )
