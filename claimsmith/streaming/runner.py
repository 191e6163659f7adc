"""Starting streams into idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def append_to_parquet(stream: DataFrame, path: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None,
                      query_name: str | None = None) -> StreamingQuery:
    """Append new rows to a Parquet folder.

    The file sink records committed batches in its own log next to the
    data, so a replayed batch is never written twice.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start()


def complete_to_parquet(stream: DataFrame, path: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None,
                        query_name: str | None = None) -> StreamingQuery:
    """Keep the whole result table of an aggregating stream at ``path``.

    Complete mode re-emits the full table each trigger; each batch replaces
    the folder's contents, so a replay rewrites the same table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = (stream.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start()


def per_batch(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
              available_now: bool = True, processing_time: str | None = None,
              query_name: str | None = None) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` per micro-batch (append mode).

    Handlers must be idempotent per ``batch_id``: after a failure the last
    batch is handed over again with the same id and the same rows.
    """
    writer = (stream.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
