"""Threshold bands and flags built from small data specs."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    "==": lambda c, v: c == v,
}


def band(col: Column | str, thresholds: list[tuple[str, Any, Any]], default: Any) -> Column:
    """Label of the first matching ``(op, value, label)``; NULL gets the default."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for op, value, label in thresholds:
        cond = _OPS[op](c, value)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (a NULL condition gives 0)."""
    return F.when(cond, 1).otherwise(0)


# Priority levels and their numeric rank; any other text ranks 1.
PRIORITY_RANKS = {"Critical": 4, "High": 3, "Medium": 2}


def priority_rank(level: Column | str) -> Column:
    c = F.col(level) if isinstance(level, str) else level
    return band(c, [("==", k, v) for k, v in PRIORITY_RANKS.items()], 1)
