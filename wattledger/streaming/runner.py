"""Run a streaming query until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wattledger.storage import Workspace, scratch_space

# Called with a micro-batch, its ID and a scratch workspace. A batch may be replayed on restart.
BatchHandler = Callable[[DataFrame, int, Workspace], None]


def process_available_batches(
    workspace: Workspace, name: str, stream: DataFrame, handler: BatchHandler
) -> None:
    """Resume from ``checkpoints/<name>``, call ``handler`` on each available batch, then return."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_space(workspace.spark) as scratch:
            handler(batch, batch_id, scratch)

    (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", workspace.path("checkpoints", name))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
