"""Tables loaded from files that other departments deliver.

Every load replaces its tables in the catalog, so that loading the same files again gives
the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from urbanlake.operators.people import salary_band
from urbanlake.schemas import SCHEMAS, flat_schema
from urbanlake.session import scratch_path
from urbanlake.sources.files import read_csv_files, read_record_files
from urbanlake.sources.lake import materialize
from urbanlake.sources.sinks import overwrite_table

#: Catalog database of the loaded files.
LANDING = "landing"
PLACE = ["source_file", "line_no"]


def import_people(spark: SparkSession, files: list[str]) -> DataFrame:
    """The people of CSV, TXT and JSON files, with salary bands, stored as ``landing.people``."""
    people = salary_band(read_record_files(spark, files, SCHEMAS["people_records"]))
    return spark.table(overwrite_table(people, f"{LANDING}.people"))


def typed_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Text records in the schema's types, with their place and ``reason``: the columns
    whose values don't fit, or null if all do.  Empty fields are null."""
    columns, misfits = [], []
    for field in schema:
        text, kind = F.nullif(field.name, F.lit("")), field.dataType.simpleString()
        value = text if kind == "string" else text.try_cast(kind)
        columns.append(value.alias(field.name))
        if kind != "string":
            misfits.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{field.name} is not {kind}")))
    return lines.select(*columns, *PLACE, F.nullif(F.concat_ws(", ", *misfits), F.lit("")).alias("reason"))


def column_profile(rows: DataFrame) -> DataFrame:
    """Per column: rows, filled values (neither null nor empty text), different ones among
    these, and the characters of text columns.  Counts equal values first, so that all
    columns are reduced in one pass; a table without rows has zeros."""
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    values = rows.select([F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in rows.columns]).unpivot([], rows.columns, "column_name", "value")
    counted = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    every = rows.sparkSession.createDataFrame([(c, None, 0) for c in rows.columns], "column_name string, value string, n long")
    filled = F.col("value").isNotNull()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return counted.unionByName(every).groupBy("column_name").agg(
        total("n").alias("loaded_rows"), total(F.when(filled, F.col("n"))).alias("filled"), F.count("value").alias("distinct_values"),
        F.when(F.col("column_name").isin(texts), total(F.col("n") * F.length("value"))).alias("characters"))


def load_city_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Load CSV files into a typed table each and report what arrived in every column.

    ``files`` has a glob for each table.  A record with a value that doesn't fit its column
    goes to ``landing.<table>_rejected`` with its file, line and the reason; all others go
    to ``landing.<table>``."""
    root, reports = scratch_path(spark, "file-load"), []
    for table, pattern in files.items():
        schema = SCHEMAS[table]
        lines = read_csv_files(spark, pattern, flat_schema(", ".join(f"{c} string" for c in schema.names)))
        records = materialize(typed_records(lines, schema), f"{root}/{table}")
        loaded = spark.table(overwrite_table(records.where("reason IS NULL").drop(*PLACE, "reason"), f"{LANDING}.{table}"))
        rejected = spark.table(overwrite_table(records.where("reason IS NOT NULL"), f"{LANDING}.{table}_rejected")).count()
        reports.append(column_profile(loaded).select(
            F.lit(table).alias("table_name"), "column_name", "loaded_rows", F.lit(rejected).cast("long").alias("rejected_rows"),
            "filled", "distinct_values", "characters"))
    return materialize(reduce(DataFrame.unionByName, reports), f"{root}/report")
