"""Collect task metrics for a Spark action from the status tracker."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from filinglake.workspace import unique_name


def collect_job_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run `action` and sum metrics over its jobs and those of any streaming query it returns."""
    sc = spark.sparkContext
    job_groups = [unique_name("measured")]
    sc.setLocalProperty("spark.jobGroup.id", job_groups[0])
    try:
        if isinstance(result := action(), StreamingQuery):
            job_groups.append(result.runId)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, totals = sc.statusTracker(), Counter()
    jobs = [
        tracker.getJobInfo(job_id)
        for group in job_groups
        for job_id in tracker.getJobIdsForGroup(group)
    ]
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            totals.update(
                tasks=stage.numCompleteTasks(),
                shuffled_rows=stage.shuffleWriteRecords(),
                shuffled_bytes=stage.shuffleWriteBytes(),
                result_bytes=stage.resultSize(),
            )
    return totals
