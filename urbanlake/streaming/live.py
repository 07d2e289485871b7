"""Named live views of the streams for the operations console."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_live_view(df: DataFrame, name: str, mode: str = "append", sink: str = "console",
                    checkpoint: str | None = None, path: str | None = None,
                    available_now: bool = False, interval: str = "5 seconds") -> StreamingQuery:
    """Start a named query on the console, in memory (tests), or to a Parquet folder."""
    writer = df.writeStream.queryName(name).outputMode(mode)
    if sink == "parquet":
        writer = writer.format("parquet").option("path", path)
    else:
        writer = writer.format(sink)
        if sink == "console":
            writer = writer.option("truncate", False)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()
