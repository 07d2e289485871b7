"""Numeric helpers for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_up(col: Column | str, scale: int = 0) -> Column:
    """Round half up on the value's decimal form, returned as a double."""
    return F.round(_c(col).cast("double"), scale)


def percent(part: Column | str, total: Column | str, scale: int = 1) -> Column:
    """part / total x 100 in exact decimals, rounded half up; NULL when total is 0."""
    ratio = F.try_divide(_c(part).cast("decimal(20,0)") * 100, _c(total).cast("decimal(20,0)"))
    return F.round(ratio, scale).cast("double")


def mean_rounded(col: Column | str, scale: int) -> Column:
    """Aggregate: the exact mean of the values' decimal forms, rounded half up.

    Averaging doubles can land just below a half (7.164999... for 7.165), so
    the mean is taken over exact decimals before rounding.
    """
    exact = _c(col).cast("string").cast("decimal(28,10)")
    return F.round(F.avg(exact), scale).cast("double")


def age_years(dob: Column | str, as_of: Column | str) -> Column:
    """Whole days elapsed since the date of birth divided by 365.25."""
    return F.datediff(_c(as_of), _c(dob)) / F.lit(365.25)


def format_measure(col: Column | str, kind: str) -> Column:
    """Report text: ``money`` as $1,234.50, ``years`` as 41.3 years."""
    c = _c(col)
    if kind == "money":
        return F.concat(F.lit("$"), F.format_number(c, 2))
    if kind == "years":
        return F.concat(F.format_number(c, 1), F.lit(" years"))
    raise ValueError(f"unknown measure kind: {kind}")
