"""Measure shuffle and output row counts from task metrics, and Python worker usage from the physical plan."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def moved_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the rows ``shuffled`` and ``written`` by jobs in the block. It is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = spark._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
            )


def count_python_workers_per_task(df: DataFrame) -> int:
    """Return the maximum number of Python operators in any stage of the plan. A task needs one worker per operator."""

    def count_per_stage(node: JavaObject) -> list[int]:
        """Return Python operator counts for the stage containing ``node``, followed by each upstream stage."""
        child_counts = [
            count_per_stage(node.children().apply(index))
            for index in range(node.children().size())
        ]
        current_count = bool(re.search("Python|Arrow|Pandas", node.nodeName())) + sum(
            counts[0] for counts in child_counts
        )
        stage_counts = [
            current_count,
            *(count for counts in child_counts for count in counts[1:]),
        ]
        return [0, *stage_counts] if "Exchange" in node.nodeName() else stage_counts

    plan = df._jdf.queryExecution().executedPlan()
    return max(
        count_per_stage(
            plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )
