"""Write a stream to a warehouse with exactly-once micro-batch processing."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from policybook.operators.sizing import small_tasks
from policybook.sources.files import Location
from policybook.sources.scratch import scratch_scope
from policybook.sources.warehouse import Transaction, Warehouse

BatchHandler = Callable[[Transaction, DataFrame], None]

_NO_BATCH_ID = -1


class LostCheckpointError(RuntimeError):
    """Raised when a stream's checkpoint differs from the one its tables were written with."""


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    By default a job processes all available data and stops, which suits scheduled runs. Setting
    ``every`` to a trigger interval such as ``"5 minutes"`` keeps it running. ``files_per_batch``
    limits the size of each micro-batch.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Pass each micro-batch to ``handler`` within a transaction that also records the batch ID.

    On restart Spark replays the unfinished batch. If it was already committed it is skipped;
    otherwise none of its writes were ever visible. Batch IDs are only meaningful within one
    checkpoint, so a stream whose checkpoint was lost fails rather than skip or duplicate rows.
    """
    checkpoint = f"{warehouse.root}/_streams/{name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            Location(warehouse.spark, f"{checkpoint}/metadata").read_text()
        )["id"]
        with scratch_scope(warehouse.spark), warehouse.transaction() as changes:
            if changes.progress.setdefault(f"{name} query", query_id) != query_id:
                raise LostCheckpointError(
                    f"restore {checkpoint}, or start a new warehouse"
                )
            if name not in changes.progress or changes.progress[name] < batch_id:
                with small_tasks(batch.sparkSession, batch):
                    handler(changes, batch)
                changes.progress[name] = batch_id

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    # Spark assigns a batch's files to tasks before its handler is called.
    with small_tasks(stream.sparkSession):
        query = (
            stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
    if name not in warehouse.snapshot().progress:
        # No files have arrived yet. Process an empty batch so the tables exist and can be read.
        process_batch(warehouse.spark.createDataFrame([], stream.schema), _NO_BATCH_ID)
