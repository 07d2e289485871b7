"""Landing of the sensor topics as date-partitioned Parquet folders.

Each topic runs as its own checkpointed query writing to a file sink, which
commits every micro-batch exactly once: stopping a query at any point and
starting it again from its checkpoint loses and repeats nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urbanlake.streaming.enrich import ENRICHERS

log = logging.getLogger(__name__)


def add_ingestion_columns(df: DataFrame) -> DataFrame:
    """processing_time and the ingestion_date the rows are partitioned by."""
    now = F.current_timestamp()
    return df.withColumns({"processing_time": now, "ingestion_date": F.to_date(now)})


def write_lake_stream(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                      available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Append to Parquet partitioned by ingestion_date, checkpointed."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint)
              .partitionBy("ingestion_date"))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def ingest_topics(sources: dict[str, Callable[[], DataFrame]], root: str,
                  available_now: bool = True) -> dict[str, StreamingQuery]:
    """Decode, enrich and land every topic; one failing to start does not stop the rest.

    ``sources`` maps a topic to a function returning its streaming DataFrame.
    Landed rows go to ``root/<topic>`` with checkpoints in ``root/_checkpoints/<topic>``.
    """
    queries: dict[str, StreamingQuery] = {}
    for topic, make_source in sources.items():
        try:
            enriched = add_ingestion_columns(ENRICHERS[topic](make_source()))
            queries[topic] = write_lake_stream(
                enriched, f"{root}/{topic}", f"{root}/_checkpoints/{topic}",
                name=f"lake_{topic}", available_now=available_now)
        except Exception:
            log.exception("topic %s failed to start", topic)
    return queries
