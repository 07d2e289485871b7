"""Dimension lookups used by fact loads.

Dimensions are joined by business key to fetch surrogate keys.  A dimension is
broadcast only after its row count has been checked against a limit; above it
the join is left to a shuffle join, where adaptive execution splits skewed
keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000

# Open end of a dimension version.
OPEN_END = "9999-12-31 00:00:00"


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a dimension whose row count is at most ``max_rows``."""
    return F.broadcast(dim) if dim.limit(max_rows + 1).count() <= max_rows else dim


def lookup_inner(fact: DataFrame, dim: DataFrame, key: str, sk: str,
                 dim_key: str | None = None) -> DataFrame:
    """Swap a business key for a surrogate key; unmatched and NULL keys drop."""
    side = bounded_broadcast(dim).select(F.col(dim_key or key).alias(key), sk)
    return fact.join(side, key, "inner")


def lookup_unique(fact: DataFrame, dim: DataFrame, key: str, sk: str,
                  dim_key: str | None = None) -> DataFrame:
    """Left lookup with at most one match per key (the highest surrogate key).

    A miss or a NULL key leaves ``sk`` NULL and keeps the fact row.
    """
    side = (dim.where(F.col(dim_key or key).isNotNull())
            .groupBy(F.col(dim_key or key).alias(key)).agg(F.max(sk).alias(sk)))
    return fact.join(bounded_broadcast(side), key, "left")


def lookup_all(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left lookup keeping every match."""
    return fact.join(bounded_broadcast(dim), key, "left")


def lookup_current(fact: DataFrame, versions: DataFrame, key: str, sk: str) -> DataFrame:
    """Inner lookup against the current version of a versioned dimension."""
    current = bounded_broadcast(versions).where(F.col("is_current")).select(key, sk)
    return fact.join(current, key, "inner")


def lookup_as_of(fact: DataFrame, versions: DataFrame, key: str, sk: str,
                 at: str) -> DataFrame:
    """Inner point-in-time lookup: ``valid_from <= at < valid_to`` (open end = 9999-12-31).

    Planned as an equi-join on the key with the interval as a residual
    condition, so it never compares all pairs.
    """
    side = bounded_broadcast(versions).select(
        F.col(key).alias("_vkey"), sk, "valid_from",
        F.coalesce("valid_to", F.lit(OPEN_END).cast("timestamp_ntz")).alias("_vto"))
    cond = ((fact[key] == side["_vkey"]) & (side["valid_from"] <= fact[at])
            & (fact[at] < side["_vto"]))
    return fact.join(side, cond, "inner").drop("_vkey", "valid_from", "_vto")


def new_keys(source: DataFrame, target: DataFrame, key: str,
             target_key: str | None = None) -> DataFrame:
    """Source rows whose key is not yet in the target."""
    existing = target.select(F.col(target_key or key).alias(key)).distinct()
    return source.join(existing, key, "left_anti")


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, NULL counting as equal to NULL only."""
    cond = None
    for a, b in zip(left, right):
        part = ~a.eqNullSafe(b)
        cond = part if cond is None else cond | part
    return cond if cond is not None else F.lit(False)


def detect_changes(source: DataFrame, current: DataFrame, key: str,
                   tracked: list[str] | tuple[str, ...]) -> DataFrame:
    """Label each source row ``new``, ``changed`` or ``unchanged`` against the
    current rows, comparing the tracked columns null-safely."""
    cur = current.select(F.col(key).alias("_ck"), *[F.col(c).alias(f"_c_{c}") for c in tracked])
    joined = source.join(cur, source[key] == cur["_ck"], "left")
    differs = null_safe_differs([F.col(c) for c in tracked], [F.col(f"_c_{c}") for c in tracked])
    change = (F.when(F.col("_ck").isNull(), "new").when(differs, "changed")
              .otherwise("unchanged"))
    return joined.withColumn("change", change).drop("_ck", *[f"_c_{c}" for c in tracked])
