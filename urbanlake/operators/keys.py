"""Consecutive surrogate keys without funnelling rows through one task.

A global ``row_number()`` sorts every row in a single task.  Instead the rows
are range-partitioned on the ordering columns and sorted inside each
partition; the partitioned result is checkpointed so that it cannot change
between the two passes; a table with one row per partition turns partition
sizes into starting offsets; and each row adds its position inside its
partition.  The per-partition table is bounded by the partition count, so it
is safe to broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from urbanlake.session import checkpoint_root

# Key sets up to this many rows are numbered by one window task; larger ones
# take the partitioned path.
SINGLE_TASK_ROWS = 1_000_000


def consecutive_keys(df: DataFrame, order: list[Column | str], key: str,
                     start: int | Column = 1, partitions: int | None = None,
                     single_task_rows: int = SINGLE_TASK_ROWS) -> DataFrame:
    """Add ``key`` numbering the rows start, start+1, ... in ``order``.

    The order must be total (no ties) for the numbering to be deterministic.
    A key set whose row count is within ``single_task_rows`` (checked first)
    is numbered by a single ``row_number`` window; larger sets are numbered
    per range partition.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    if df.limit(single_task_rows + 1).count() <= single_task_rows:
        numbered = df.withColumn("_kn", F.row_number().over(Window.orderBy(*order)))
        return numbered.withColumn(key, (start_col + F.col("_kn") - 1).cast("bigint")).drop("_kn")
    return _partitioned_keys(df, order, key, start_col, partitions)


def places_within(df: DataFrame, groups: list[str], order: list[Column], place: str) -> DataFrame:
    """Add ``place`` numbering the rows of each group 1, 2, ... in a total ``order``.

    All rows get one consecutive numbering by group, less the first number of their own
    group, so that a large group doesn't have to fit into one task.  Null is a group."""
    numbered = consecutive_keys(df, [F.col(g).asc_nulls_first() for g in groups] + order, "_place")
    firsts = numbered.groupBy(*[F.col(g).alias(f"_g{k}") for k, g in enumerate(groups)]).agg(F.min("_place").alias("_first"))
    own = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_g{k}")) for k, g in enumerate(groups)])
    return numbered.join(firsts, own).select(*df.columns, (F.col("_place") - F.col("_first") + 1).alias(place))


def _partitioned_keys(df: DataFrame, order: list[Column | str], key: str, start_col: Column,
                      partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_kp", F.spark_partition_id())
               .withColumn("_km", F.monotonically_increasing_id()))
    fixed = ordered.checkpoint(eager=True)
    sizes = fixed.groupBy("_kp").agg(F.count(F.lit(1)).alias("_kn"),
                                     F.min("_km").alias("_kfirst"))
    before = Window.orderBy("_kp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_koff", F.coalesce(F.sum("_kn").over(before), F.lit(0)))
    numbered = fixed.join(F.broadcast(offsets.select("_kp", "_koff", "_kfirst")), "_kp")
    return numbered.withColumn(
        key, (start_col + F.col("_koff") + F.col("_km") - F.col("_kfirst")).cast("bigint")
    ).drop("_kp", "_km", "_koff", "_kfirst")
