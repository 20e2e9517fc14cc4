"""Helpers for capturing the shuffle metrics of Spark stages."""

from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def shuffles(spark):
    """Yield a list that is populated on exit with each executed stage's ``tasks``, ``rows_read`` and ``bytes_written``."""
    sc = spark.sparkContext._jsc.sc()
    stage_metrics = []

    def list_stages():
        sc.listenerBus().waitUntilEmpty()
        quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return sc.statusStore().stageList(
            None, False, False, quantiles, spark._jvm.java.util.ArrayList()
        )

    previous_stages = list_stages()
    last_stage_id = (
        -1 if previous_stages.isEmpty() else previous_stages.head().stageId()
    )
    yield stage_metrics
    stages_newest_first = list_stages().iterator()
    while (
        stages_newest_first.hasNext()
        and (stage := stages_newest_first.next()).stageId() > last_stage_id
    ):
        if n_tasks := stage.numCompleteTasks():
            shuffle_metrics = {
                "rows_read": stage.shuffleReadRecords(),
                "bytes_written": stage.shuffleWriteBytes(),
            }
            stage_metrics.append(SimpleNamespace(tasks=n_tasks, **shuffle_metrics))
