"""Measure shuffle and output volume from Spark's task metrics."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager

from shelfmark.session import session_settings


@contextmanager
def workload(spark):
    """Yield a Counter that is populated with the block's stage metrics on exit.

    Automatic broadcast joins are disabled so that joins are planned as they are for large tables.
    """
    scala_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        marker_data = spark.sparkContext._jvm.java.util.Collections.singletonList(0)
        spark.sparkContext._jsc.parallelize(marker_data, 1).count()
        scala_context.listenerBus().waitUntilEmpty()
        return scala_context.statusStore().jobsList(None).head().stageIds().head()

    metrics = Counter()
    first_stage_id = run_marker_stage()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield metrics
    for stage_id in range(first_stage_id, run_marker_stage()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id) is None:
            continue
        stage = scala_context.statusStore().lastStageAttempt(stage_id)
        metrics["rows_shuffled"] += stage.shuffleWriteRecords()
        metrics["bytes_shuffled"] += stage.shuffleWriteBytes()
        metrics["rows_stored"] += stage.outputRecords()
        avg_rows_per_task = stage.shuffleReadRecords() // max(
            stage.numCompleteTasks(), 1
        )
        metrics["most_rows_per_task"] = max(
            metrics["most_rows_per_task"], avg_rows_per_task
        )
