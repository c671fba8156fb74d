"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(df: DataFrame, process, checkpoint: str, trigger: dict | None = None,
          output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Start ``df`` with ``process(batch_df, batch_id)`` per micro-batch.

    ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g. ``{"processingTime": "10 seconds"}``
    for a live job or ``{"availableNow": True}`` to drain what is there and stop.
    """
    writer = df.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; raise its failure if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
