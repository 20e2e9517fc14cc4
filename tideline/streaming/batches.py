"""Run a streaming query as a series of micro-batch writes with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tideline.runtime import scratch_root


def start_foreach_batch_query(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` on each micro-batch and checkpoints to ``folder/progress``.

    A restart resumes after the last committed batch and replays any uncommitted one with the same
    rows and batch ID, so ``apply_batch`` must be idempotent. With a trigger ``interval``, such as
    ``"10 minutes"``, the query keeps running; otherwise it processes all available data and stops.
    """
    scratch_root(stream.sparkSession)
    writer = stream.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", f"{folder}/progress"
    )
    return writer.trigger(
        **({"processingTime": interval} if interval else {"availableNow": True})
    ).start()
