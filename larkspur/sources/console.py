"""Printing a table or a stream's micro-batches for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def preview(df: DataFrame, n: int = 20, checkpoint: str | None = None,
            interval: str | None = "5 seconds") -> StreamingQuery | None:
    """Show the first ``n`` rows of a table, or print every micro-batch of a stream to the
    console (returning the running query)."""
    if not df.isStreaming:
        df.show(n, truncate=False)
        return None
    writer = df.writeStream.format("console").option("numRows", n).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
