"""Table and file sinks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def normalise_table_name(name: str) -> str:
    """Lower-case, with spaces and hyphens turned into underscores."""
    return re.sub(r"[ \-]", "_", name.lower())


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def overwrite_table(df: DataFrame, name: str, path: str | None = None,
                    partition_by: list[str] | None = None) -> str:
    """Full refresh of a catalog table ``[database.]name``; returns its full name.

    Replacing the table's rows is the purpose of this call; ``path`` should be
    the table's own folder.
    """
    spark = df.sparkSession
    parts = name.split(".")
    table = normalise_table_name(parts[-1])
    full = table
    if len(parts) == 2:
        ensure_database(spark, parts[0])
        full = f"{parts[0]}.{table}"
    source = df.hint("rebalance", *partition_by) if partition_by else df
    writer = source.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(full)
    return full


def append_table(df: DataFrame, name: str) -> None:
    """Append rows with no duplicate check."""
    df.write.mode("append").format("parquet").saveAsTable(name)


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV part files with a header row; an existing folder is left alone unless
    ``mode`` says otherwise."""
    df.write.mode(mode).option("header", True).csv(path)


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON Lines part files; an existing folder is left alone unless ``mode`` says otherwise."""
    df.write.mode(mode).json(path)
