"""Helpers for collecting Spark stage metrics."""

from collections.abc import Callable
from uuid import uuid4

from tripflow.session import overriding


def collect_stages(spark, job: Callable[[], object]) -> list:
    """Run ``job`` with automatic broadcast joins disabled and return the last attempt of each stage."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with overriding(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert stage_ids
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_input_rows(spark, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of rows read across all scans."""
    return sum(stage.inputRecords() for stage in collect_stages(spark, job))
