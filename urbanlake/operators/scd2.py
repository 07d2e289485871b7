"""Type-2 history of the building register.

Register snapshots are applied in date order.  A building's first appearance
opens a version valid from 1900-01-01; a later snapshot whose tracked columns
differ (NULL equals only NULL) closes the current version at the snapshot date
and opens a new one carrying all of that snapshot's columns.  Untracked
changes alone do nothing, and buildings missing from a snapshot stay open.

``scd2_history`` builds the whole history in one pass: every building's
snapshots are compared with the previous one by a window partitioned by the
building id, which holds one row per snapshot, so no partition grows with the
table.  ``apply_snapshot`` is the incremental form used by a daily load; both
give the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from urbanlake.functions.text import clean_strings
from urbanlake.operators.keys import consecutive_keys
from urbanlake.operators.lookups import detect_changes, null_safe_differs

# Start of the first version of every building.
INITIAL_VALID_FROM = "1900-01-01 00:00:00"

HISTORY_TRACKED = ("building_name", "zone_id", "status")
OWNERSHIP_TRACKED = ("status", "owner_name", "building_name")

ATTRIBUTES = ("building_id", "building_name", "zone_id", "building_type", "owner_name",
              "address", "lat", "lon", "status")

VERSION_COLUMNS = ["building_sk", *ATTRIBUTES, "valid_from", "valid_to", "is_current"]


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """Cleaned snapshot rows, one per (snapshot_date, building_id).

    Identical rows count once; a building listed with differing rows in one
    snapshot is left out of that snapshot.
    """
    cleaned = clean_strings(snapshots).where(F.col("building_id").isNotNull())
    cleaned = cleaned.select("snapshot_date", *ATTRIBUTES).distinct()
    others = [c for c in ATTRIBUTES if c != "building_id"]
    grouped = cleaned.groupBy("snapshot_date", "building_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(F.struct(*others)).alias("_r"))
    return grouped.where(F.col("_rows") == 1).select(
        "snapshot_date", "building_id", *[F.col(f"_r.{c}").alias(c) for c in others])


def _as_timestamp(d):
    return F.to_timestamp_ntz(F.date_format(d, "yyyy-MM-dd HH:mm:ss"))


def _conform(df: DataFrame) -> DataFrame:
    return df.withColumns({"lat": F.col("lat").try_cast("decimal(9,6)"),
                           "lon": F.col("lon").try_cast("decimal(9,6)")})


def scd2_history(snapshots: DataFrame, tracked: tuple[str, ...] = HISTORY_TRACKED,
                 stamp_entry_date: bool = False) -> DataFrame:
    """The full version history built from every register snapshot."""
    rows = clean_snapshots(snapshots)
    per_key = Window.partitionBy("building_id").orderBy("snapshot_date")
    prev = [F.lag(c).over(per_key) for c in tracked]
    first = F.lag("snapshot_date").over(per_key).isNull()
    changed = first | null_safe_differs([F.col(c) for c in tracked], prev)
    versions = rows.withColumn("_opens", changed).where("_opens").drop("_opens")
    next_open = F.lead("snapshot_date").over(per_key)
    versions = versions.withColumns({
        "_first": F.lag("snapshot_date").over(per_key).isNull(),
        "_closed_on": next_open,
    })
    versions = versions.withColumns({
        "valid_from": F.when(F.col("_first"), F.lit(INITIAL_VALID_FROM).cast("timestamp_ntz"))
                       .otherwise(_as_timestamp(F.col("snapshot_date"))),
        "valid_to": _as_timestamp(F.col("_closed_on")),
        "is_current": F.col("_closed_on").isNull(),
    })
    if stamp_entry_date:
        versions = versions.withColumn(
            "entry_date_key",
            F.date_format(F.coalesce("_closed_on", "snapshot_date"), "yyyyMMdd").cast("int"))
    numbered = consecutive_keys(versions, [F.col("snapshot_date"), F.col("building_id")],
                                "building_sk")
    cols = VERSION_COLUMNS + (["entry_date_key"] if stamp_entry_date else [])
    return _conform(numbered).select(*cols)


def apply_snapshot(dim: DataFrame | None, snapshot: DataFrame,
                   tracked: tuple[str, ...] = HISTORY_TRACKED,
                   stamp_entry_date: bool = False,
                   last_applied: dt.date | None = None,
                   added_on: str | None = None) -> DataFrame:
    """Apply one register snapshot (all rows share one snapshot_date) to a dimension.

    Returns the new dimension: closed history unchanged, current versions
    either kept or closed, and new versions for new or changed buildings.
    Raises ValueError when the snapshot is older than ``last_applied``, the date
    of the snapshot applied before, or than a version start or end already in the
    dimension.  First versions start in 1900, so only ``last_applied`` can tell
    after a load that closed no version.  ``added_on`` names a column that keeps the
    snapshot date by which a version was added.
    """
    rows = clean_snapshots(snapshot)
    snap_date = rows.agg(F.max("snapshot_date")).collect()[0][0]
    if snap_date is None:
        return dim
    if last_applied is not None and snap_date < last_applied:
        raise ValueError(f"snapshot {snap_date} is older than the last one, {last_applied}")
    as_of = F.lit(f"{snap_date:%Y-%m-%d} 00:00:00").cast("timestamp_ntz")
    stamp = int(f"{snap_date:%Y%m%d}")
    cols = (VERSION_COLUMNS + (["entry_date_key"] if stamp_entry_date else [])
            + ([added_on] if added_on else []))
    if dim is None:
        history = None
        current = None
        start = 1
    else:
        newest = dim.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).collect()[0][0]
        if newest is not None and f"{newest:%Y-%m-%d}" > f"{snap_date:%Y-%m-%d}":
            raise ValueError(f"snapshot {snap_date} is older than the current versions")
        history = dim.where(~F.col("is_current"))
        current = dim.where(F.col("is_current"))
        start = (dim.agg(F.max("building_sk")).collect()[0][0] or 0) + 1

    src = rows.select(*ATTRIBUTES)
    if current is None:
        opened = src.withColumn("valid_from", F.lit(INITIAL_VALID_FROM).cast("timestamp_ntz"))
        kept = closed = None
    else:
        labelled = detect_changes(src, current, "building_id", tracked)
        changed = labelled.where(F.col("change") == "changed").select("building_id")
        kept = current.join(changed, "building_id", "left_anti")
        closing = {"valid_to": as_of, "is_current": F.lit(False)}
        if stamp_entry_date:
            closing["entry_date_key"] = F.lit(stamp)
        closed = current.join(changed, "building_id", "left_semi").withColumns(closing)
        opened = labelled.where(F.col("change") != "unchanged").select(
            *ATTRIBUTES,
            F.when(F.col("change") == "new", F.lit(INITIAL_VALID_FROM).cast("timestamp_ntz"))
            .otherwise(as_of).alias("valid_from"))
    opened = opened.withColumns({"valid_to": F.lit(None).cast("timestamp_ntz"),
                                 "is_current": F.lit(True)})
    if stamp_entry_date:
        opened = opened.withColumn("entry_date_key", F.lit(stamp))
    if added_on:
        opened = opened.withColumn(added_on, F.lit(snap_date))
    opened = _conform(consecutive_keys(opened, [F.col("building_id")], "building_sk",
                                       start=start)).select(*cols)
    parts = [p for p in (history, kept, closed) if p is not None]
    out = opened
    for p in parts:
        out = p.select(*cols).unionByName(out)
    return out


def snapshot_changes(snapshots: DataFrame, tracked: tuple[str, ...] = HISTORY_TRACKED
                     ) -> DataFrame:
    """What each register snapshot did to the history: buildings new, changed
    (a new version), unchanged, and skipped for conflicting rows."""
    cleaned = (clean_strings(snapshots).where(F.col("building_id").isNotNull())
               .select("snapshot_date", *ATTRIBUTES).distinct())
    conflicts = (cleaned.groupBy("snapshot_date", "building_id").agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > 1).groupBy("snapshot_date")
                 .agg(F.count(F.lit(1)).alias("skipped_buildings")))
    rows = clean_snapshots(snapshots)
    per_key = Window.partitionBy("building_id").orderBy("snapshot_date")
    first = F.lag("snapshot_date").over(per_key).isNull()
    changed = null_safe_differs([F.col(c) for c in tracked],
                                [F.lag(c).over(per_key) for c in tracked])
    kind = F.when(first, "new").when(changed, "changed").otherwise("unchanged")
    counts = (rows.withColumn("_kind", kind).groupBy("snapshot_date")
              .agg(F.count_if(F.col("_kind") == "new").alias("new_buildings"),
                   F.count_if(F.col("_kind") == "changed").alias("changed_buildings"),
                   F.count_if(F.col("_kind") == "unchanged").alias("unchanged_buildings")))
    dates = cleaned.select("snapshot_date").distinct()
    return (dates.join(counts, "snapshot_date", "left").join(conflicts, "snapshot_date", "left")
            .fillna(0, ["new_buildings", "changed_buildings", "unchanged_buildings",
                        "skipped_buildings"])
            .orderBy("snapshot_date"))
