"""Repeated loads of the city warehouse on top of its stored dimensions.

Surrogate keys are given once: a load only adds the keys it has not seen, numbered from
the stored maximum, and the building versions that a register snapshot opens.  So facts of
earlier loads stay valid, and reports over them keep their meaning.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.functions.text import clean_strings
from urbanlake.operators import dimensions as D
from urbanlake.operators import facts as FA
from urbanlake.operators import scd2
from urbanlake.operators.keys import consecutive_keys
from urbanlake.operators.lookups import new_keys
from urbanlake.sources.versions import TableStore

LOAD_DATE = "load_date"
BUILDINGS = "dim_buildings"


def new_members(stored: DataFrame | None, source: DataFrame, spec: D.DimensionSpec, load_date: dt.date) -> DataFrame:
    """The source rows whose keys are not stored yet, numbered from the stored maximum + 1
    in text order and stamped with the load's date."""
    top = (stored.agg(F.max(spec.sk)).first()[0] or 0) if stored is not None else 0
    fresh = new_keys(source, stored, spec.key) if stored is not None else source
    numbered = consecutive_keys(fresh, [F.col(spec.key)], spec.sk, start=top + 1)
    return numbered.select(spec.sk, *[target for target, _, _ in spec.columns], F.lit(load_date).alias(LOAD_DATE))


def load_dimensions(store: TableStore, snapshot: DataFrame, devices: DataFrame, city_codes: DataFrame) -> dt.date:
    """Apply one register snapshot with the devices and codes known by then.

    All rows of ``snapshot`` share their ``snapshot_date``, which is the load's date.  A
    snapshot older than that of the last load is refused with ValueError before anything
    is stored; loading the last one again adds and changes no row."""
    before = store.current()
    load_date = snapshot.agg(F.max("snapshot_date")).first()[0]
    if load_date is None:
        raise ValueError("the building snapshot has no rows")
    if before.load_date and load_date < before.load_date:
        raise ValueError(f"snapshot {load_date} is older than the last one loaded, {before.load_date}")
    buildings = scd2.apply_snapshot(store.read(BUILDINGS, before), snapshot, last_applied=before.load_date, added_on=LOAD_DATE)
    added = {}
    for spec in D.DIMENSIONS.values():
        source = D.dimension_source(spec, devices=devices, city_codes=city_codes)
        members = new_members(store.read(spec.table, before), source, spec, load_date)
        if spec.table not in before.tables or not members.isEmpty():
            added[spec.table] = members
    store.commit(load_date, replaced={BUILDINGS: buildings}, appended=added)
    return load_date


def load_facts(store: TableStore, readings: dict[str, DataFrame]) -> None:
    """Replace the five facts by all given readings, with the stored dimensions' keys.
    ``readings`` has a source table for each fact, by the table's name."""
    now = store.current()
    dims = {name: store.read(spec.table, now) for name, spec in D.DIMENSIONS.items()}
    dims |= {"buildings": store.read(BUILDINGS, now), "calendar": D.calendar_from_readings(list(readings.values()))}
    facts = {spec.table: FA.build_fact(clean_strings(readings[spec.source]), dims, spec) for spec in FA.FACTS.values()}
    store.commit(now.load_date, replaced=facts, partition_by={table: ["date_sk"] for table in facts})


def key_usage(store: TableStore) -> DataFrame:
    """Every stored dimension row with the load that added it and the number of rows in all
    facts that carry its key: ``(dimension, sk, business_key, load_date, fact_rows)``."""
    now = store.current()
    kinds = {name: (spec.table, spec.sk, spec.key) for name, spec in D.DIMENSIONS.items()}
    kinds["buildings"] = (BUILDINGS, "building_sk", "building_id")
    members = reduce(DataFrame.unionByName, [
        store.read(table, now).select(F.lit(name).alias("dimension"), F.col(sk).cast("bigint").alias("sk"),
                                      F.col(key).alias("business_key"), LOAD_DATE)
        for name, (table, sk, key) in kinds.items()])
    counts = []
    for spec in FA.FACTS.values():
        keys = [F.struct(F.lit(lk.dimension).alias("dimension"), F.col(lk.sk).cast("bigint").alias("sk"))
                for lk in spec.lookups if lk.dimension in kinds]
        counts.append(store.read(spec.table, now).select(F.explode(F.array(*keys)).alias("k")).groupBy("k.dimension", "k.sk")
                      .agg(F.count("*").alias("fact_rows")))
    used = reduce(DataFrame.unionByName, counts).groupBy("dimension", "sk").agg(F.sum("fact_rows").alias("fact_rows"))
    return members.join(used, ["dimension", "sk"], "left").fillna(0, ["fact_rows"])
