"""Data checks: key uniqueness, orphan references, row counts, topic offsets,
catalog inventory and per-meter hourly coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.functions.text import clean_text
from urbanlake.operators.lookups import bounded_broadcast


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Stack DataFrames with the same columns, matched by name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_key(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Repeated key values and the number of NULL keys, as stored (no trimming)."""
    k = F.col(key).cast("string")
    repeated = (df.where(F.col(key).isNotNull()).groupBy(k.alias("key_value"))
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(F.lit(table_name).alias("table_name"), "key_value",
                        F.lit("repeated").alias("issue"), "occurrences"))
    nulls = (df.agg(F.count_if(F.col(key).isNull()).alias("occurrences"))
             .where(F.col("occurrences") > 0)
             .select(F.lit(table_name).alias("table_name"),
                     F.lit(None).cast("string").alias("key_value"),
                     F.lit("null").alias("issue"), "occurrences"))
    return repeated.unionByName(nulls)


def reference_keys(valid: DataFrame) -> DataFrame:
    """The distinct non-NULL values of a one-column DataFrame, as column ``_ref``."""
    return valid.select(F.col(valid.columns[0]).alias("_ref")).where(
        F.col("_ref").isNotNull()).distinct()


def orphan_references(df: DataFrame, table_name: str, column: str,
                      keys: DataFrame) -> DataFrame:
    """Cleaned reference values with no match in ``keys`` (from ``reference_keys``),
    with row counts.

    NULL references pass.  The key set is broadcast after a size check; the
    readings are pre-aggregated per value before the anti join, so a hot value
    is one row by then.
    """
    values = (df.select(clean_text(column).alias("_ref")).where(F.col("_ref").isNotNull())
              .groupBy("_ref").agg(F.count(F.lit(1)).alias("rows")))
    return (values.join(bounded_broadcast(keys), "_ref", "left_anti")
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col("_ref").alias("orphan_value"), "rows"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count."""
    return union_all([df.agg(F.count(F.lit(1)).alias("record_count"))
                   .select(F.lit(name).alias("table_name"), "record_count")
                   for name, df in tables.items()])


def topic_message_counts(topics: dict[str, DataFrame]) -> DataFrame:
    """Per topic: partitions seen and the sum of their end offsets; then a total row."""
    per_topic = union_all([
        df.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("_end"))
        .agg(F.count(F.lit(1)).alias("partitions"),
             F.coalesce(F.sum("_end"), F.lit(0)).cast("bigint").alias("messages"))
        .select(F.lit(topic).alias("topic"), "partitions", "messages")
        for topic, df in topics.items()])
    total = per_topic.agg(F.lit("total").alias("topic"),
                          F.sum("partitions").cast("bigint").alias("partitions"),
                          F.sum("messages").cast("bigint").alias("messages"))
    return per_topic.unionByName(total)


def catalog_inventory(spark: SparkSession, tables: list[str], database: str | None = None
                      ) -> DataFrame:
    """Columns of catalog tables with type, nullability and the table's row count.

    Column metadata is read from the catalog (a few rows per table); row counts
    are computed by Spark.
    """
    meta = []
    for name in tables:
        qualified = f"{database}.{name}" if database else name
        for i, col in enumerate(spark.catalog.listColumns(qualified), start=1):
            meta.append((name, i, col.name, col.dataType, bool(col.nullable)))
    columns = spark.createDataFrame(
        meta, "table_name string, ordinal int, column_name string, data_type string, "
              "nullable boolean")
    counts = table_row_counts({name: spark.table(f"{database}.{name}" if database else name)
                               for name in tables})
    return (columns.join(counts, "table_name")
            .select("table_name", "ordinal", "column_name", "data_type", "nullable",
                    "record_count")
            .orderBy("table_name", "ordinal"))


def time_grid(entities: DataFrame, key: str, start: str, end: str, step: str = "1 hour",
              name: str = "slot_start") -> DataFrame:
    """Every entity with every time slot from start to end inclusive.

    The slots are generated per entity with ``explode(sequence(...))``, so the
    grid is built where the entities already are, with no cross join.
    """
    spine = F.sequence(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"),
                       F.expr(f"INTERVAL {step}"))
    return entities.select(F.col(key), F.explode(spine).alias(name))


def hourly_coverage(meters: DataFrame, readings: DataFrame, first_hour: str, last_hour: str,
                    device_col: str = "device_id", ts: Column | None = None) -> DataFrame:
    """Every meter crossed with every hour, with its reading count (0 when silent).

    The hour spine is generated per meter with ``explode(sequence(...))``, so
    the grid is built where the meters already are; readings are counted per
    (meter, hour) before they meet the grid.
    """
    hour = F.date_trunc("hour", ts if ts is not None else F.col("ts")).cast("timestamp_ntz")
    counts = (readings.select(F.col(device_col).alias("device_id"), hour.alias("hour_start"))
              .where(F.col("hour_start").isNotNull() & F.col("device_id").isNotNull())
              .groupBy("device_id", "hour_start").agg(F.count(F.lit(1)).alias("readings")))
    grid = time_grid(meters.select(F.col(device_col).alias("device_id")), "device_id",
                     first_hour, last_hour, "1 hour", "hour_start")
    return (grid.join(counts, ["device_id", "hour_start"], "left")
            .select("device_id", "hour_start",
                    F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings")))
