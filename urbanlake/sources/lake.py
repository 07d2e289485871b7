"""Folder-backed tables: write a DataFrame as Parquet and read it back.

Writing a result and reading it again also cuts its lineage, so later steps
start from files instead of recomputing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_folder(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 mode: str = "errorifexists") -> None:
    """Write Parquet; a partitioned write is first rebalanced on its partition
    columns, so each folder gets a few files of the advisory size instead of
    one file per task, and a large partition is split rather than funnelled."""
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write
    writer = writer.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_folder(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder ``path`` and return the written rows in the
    same column order, also when there are none.  An existing folder is never
    replaced."""
    write_folder(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
