"""Text cleaning.

Cleaning removes spaces and tabs at both ends of a text value and turns the
empty text that remains into NULL.  Other characters and letter case are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_BLANKS = " \t"


def clean_text(col: Column | str) -> Column:
    """Strip spaces and tabs at both ends; empty text becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.btrim(c, F.lit(_BLANKS)), F.lit(""))


def clean_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Clean every string column (or the given ones), keeping column order."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select([clean_text(f.name).alias(f.name) if f.name in targets else F.col(f.name)
                      for f in df.schema.fields])


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip spaces and tabs at both ends of every string column, keeping empty text."""
    return df.select([F.btrim(F.col(f.name), F.lit(_BLANKS)).alias(f.name)
                      if isinstance(f.dataType, StringType) else F.col(f.name)
                      for f in df.schema.fields])


def fill_unknown_member(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Replace a missing reference with its dimension's unknown member (such as B000)."""
    return df.fillna(defaults)
