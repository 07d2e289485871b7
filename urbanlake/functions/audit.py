"""Audit columns stamped on loaded rows.

The clock is injected (``as_of``) so that a rerun of a load gives identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_audit_columns(df: DataFrame, kind: str, as_of: str | None = None,
                      source_schema: str | None = None, source_table: str | None = None
                      ) -> DataFrame:
    """Stamp rows for one layer.

    ``silver``: ``dwh_create_date``; ``star``: ``entry_date_key`` (yyyyMMdd);
    ``replica``: ``_etl_timestamp``, ``_source_schema``, ``_source_table``;
    ``stream``: ``processing_time`` and ``ingestion_date`` from the current time.
    """
    at = F.lit(as_of).cast("timestamp_ntz") if as_of else F.current_timestamp().cast(
        "timestamp_ntz")
    if kind == "silver":
        return df.withColumn("dwh_create_date", at)
    if kind == "star":
        return df.withColumn("entry_date_key", F.date_format(at, "yyyyMMdd").cast("int"))
    if kind == "replica":
        return df.withColumns({"_etl_timestamp": at, "_source_schema": F.lit(source_schema),
                               "_source_table": F.lit(source_table)})
    if kind == "stream":
        now = F.current_timestamp()
        return df.withColumns({"processing_time": now, "ingestion_date": F.to_date(now)})
    raise ValueError(f"unknown audit kind: {kind}")
