"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

from urbanlake.schemas import SOURCE_TABLES


def duckdb_result(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def rows_equal(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
            elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                return False
        elif x != y:
            return False
    return True


def assert_matches(df, sql: str, data_dir: str, ordered: bool = False):
    spark_cols = df.columns
    spark_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, rows = duckdb_result(sql, data_dir)
    rows = [tuple(_norm(v) for v in r) for r in rows]
    assert spark_cols == cols, (spark_cols, cols)
    assert len(spark_rows) == len(rows), (len(spark_rows), len(rows))
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        rows = sorted(rows, key=_key)
    for x, y in zip(spark_rows, rows):
        assert rows_equal(x, y), (x, y)
