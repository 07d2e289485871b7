"""Scans of the source tables kept as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanlake.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema.

    Filters and projections applied later are pushed into the Parquet scan.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def preview(df: DataFrame, columns: list[str], n: int = 20,
            order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of chosen columns, in ``order`` when given."""
    picked = df.select(*columns)
    return (picked.orderBy(*order) if order else picked).limit(n)


def read_lake_or_fallback(spark: SparkSession, path: str, fallback,
                          treat_empty_as_missing: bool = False, reader=None) -> DataFrame:
    """Scan a landed Parquet folder (or call ``reader()``), or call ``fallback()``
    when the folder is missing or holds no data files (or, on request, no rows).
    Other errors propagate."""
    from pyspark.errors import AnalysisException

    try:
        df = reader() if reader else spark.read.parquet(path)
    except AnalysisException as exc:
        missing = exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
        if not missing and "Unable to infer schema" not in str(exc):
            raise
        return fallback()
    if treat_empty_as_missing and df.isEmpty():
        return fallback()
    return df
