"""Keep one row per key by an ordering, with a grouped aggregation.

``min_by``/``max_by`` over a struct of the row combine partially inside every
task, so a key repeated any number of times never gathers in one place, and
the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, key: list[str] | str, order: list[str],
                  keep: str = "first") -> DataFrame:
    """One row per key: the first (or last) in ``order``, which must be total."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    rank = F.struct(*order)
    payload = F.struct(*others)
    pick = F.min_by(payload, rank) if keep == "first" else F.max_by(payload, rank)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, "_row.*")
