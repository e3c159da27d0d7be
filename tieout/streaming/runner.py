"""Run a streaming query that writes its output tables with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tieout.workspace import scratch_scope


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[int, DataFrame], None],
    folder: str,
    interval: str | None = None,
) -> None:
    """Call ``write_batch`` for each micro-batch, storing the checkpoint under ``folder``.

    After a failure Spark replays the last batch with the same ID and rows, so ``write_batch`` must be
    idempotent. This holds if it reads only earlier batches and writes only under the current batch ID.
    """

    def write_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            write_batch(batch_id, batch_df)

    writer = stream.writeStream.foreachBatch(write_in_scope)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{folder}/_progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()
