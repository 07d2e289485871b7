"""Streaming sources of the sensor topics.

A topic is read from Kafka in production, or from a folder of decoded
Parquet files (the landed form of the same messages).  Both give a streaming
DataFrame with the message fields as columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from urbanlake.schemas import SCHEMAS


def decode_json(value: Column, schema: StructType) -> list[Column]:
    """Columns of a JSON message; text that fails to decode gives NULL fields."""
    decoded = F.from_json(value.cast("string"), schema, {"mode": "PERMISSIVE"})
    return [decoded[f.name].alias(f.name) for f in schema.fields]


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      schema: StructType, starting: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic and decode its JSON messages.

    ``failOnDataLoss`` is off so that an expired offset does not stop the
    stream; the broker's partition, offset and arrival time are kept.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting)
           .option("failOnDataLoss", "false").load())
    return raw.select(F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").cast("timestamp_ntz").alias("kafka_ts"),
                      *decode_json(F.col("value"), schema))


def read_table_stream(spark: SparkSession, data_dir: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed table, oldest files first.

    The table is one Parquet file or a folder of them.  A stream takes a single file
    only from a pattern, so the path is written as one that matches the table alone.
    """
    return read_folder_stream(spark, f"{data_dir.rstrip('/')}/{table}.parque[t]",
                              SCHEMAS[table], max_files_per_trigger)


def read_folder_stream(spark: SparkSession, folder: str, schema: StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file of a folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_topic_batch(spark: SparkSession, bootstrap_servers: str, topic: str,
                     schema: StructType) -> DataFrame:
    """Bounded read of a Kafka topic from the earliest to the latest offsets, decoded."""
    raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", "earliest")
           .option("endingOffsets", "latest").load())
    return raw.select(F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").cast("timestamp_ntz").alias("kafka_ts"),
                      *decode_json(F.col("value"), schema))
