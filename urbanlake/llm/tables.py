"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanlake.session import scratch_path
from urbanlake.sources.lake import materialize


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that later
    steps neither repeat it nor depend on the executors that made it."""
    return materialize(df, scratch_path(df.sparkSession, name))


def unused_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet, whatever its letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
