"""JDBC sources and sinks.

Connection details always come from the caller.  Large tables are read in
parallel by range-partitioning on a numeric column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str,
              properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a table, or a query written as ``(SELECT ...) q``, over JDBC."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", table_or_query).option("fetchsize", fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()


# Catalog query listing base tables of a SQL Server style database.
DEFAULT_TABLE_LISTING = (
    "(SELECT TABLE_SCHEMA AS table_schema, TABLE_NAME AS table_name "
    "FROM INFORMATION_SCHEMA.TABLES WHERE TABLE_TYPE = 'BASE TABLE') t")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Write over JDBC; an overwrite truncates instead of dropping the table."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("truncate", True).option("batchsize", batch_size).mode(mode))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
