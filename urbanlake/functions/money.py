"""Parsing of raw transaction text and exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urbanlake.functions.time import parse_local_time

# Default exchange rate from US dollars to Egyptian pounds when none is given.
DEFAULT_USD_TO_EGP = 47.5

_INTEGER_TEXT = r"^[ \t]*[+-]?[0-9]+[ \t]*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_integer(text: Column | str) -> Column:
    """A base-10 integer written with optional surrounding spaces or tabs, else NULL."""
    t = _c(text)
    return F.when(t.rlike(_INTEGER_TEXT), F.btrim(t, F.lit(" \t")).try_cast("bigint"))


def parse_datetime(text: Column | str) -> Column:
    """A real date-time written yyyy-MM-dd HH:mm:ss, else NULL."""
    return parse_local_time(text, " ")


def exact_decimal(value: Column | str, scale: int = 10) -> Column:
    """A double as the decimal of its shortest text form."""
    return _c(value).cast("string").cast(f"decimal({18 + scale},{scale})")


def convert_amount(price: Column | str, quantity: Column | str,
                   rate: float = DEFAULT_USD_TO_EGP) -> Column:
    """price x quantity x rate in exact decimals, rounded half up to cents."""
    rate_text = repr(float(rate))
    total = exact_decimal(price) * _c(quantity).cast("decimal(20,0)") * F.lit(rate_text).cast(
        "decimal(12,4)")
    return F.round(total, 2).cast("decimal(18,2)")
