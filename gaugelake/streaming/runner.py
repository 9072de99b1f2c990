"""Start streaming queries that write micro-batches to lake tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugelake.runtime import setting
from gaugelake.sources.lake import Lake

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

BatchHandler = Callable[[DataFrame, str], None]


def start_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch, idempotency_key)`` for each micro-batch.

    After a restart, Spark replays the last batch with the same key, so each table can skip changes it
    has already committed. The checkpoint is stored in the lake alongside those keys. Each key includes
    the query ID, so batch IDs reused after a checkpoint reset are not mistaken for committed batches.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Spark disables AQE for stateful streams; restore the setting, as the handler's batch queries benefit from it.
        with setting(
            batch.sparkSession, AQE_ENABLED_KEY, lake.spark.conf.get(AQE_ENABLED_KEY)
        ):
            batch_handler(batch, f"{name}-{query_id}-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{lake.root}/_checkpoints/{name}"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.foreachBatch(on_batch).trigger(**trigger).start()
