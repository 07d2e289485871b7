"""Benchmark decontamination: find short test items inside documents of any length.

An item of forty words in a document of ten thousand has almost no Jaccard similarity
with it, so comparing MinHash signatures of both would miss it.  Containment is
estimated from the item's side instead: its minima under independent hash functions are
a sample of its shingles, and the share of that sample found in a document estimates
how much of the item the document contains.  Items are partitioned by size, and each
partition has as many hash functions as its items need to be found with the target
recall.  Documents that hold enough of an item's sample are then verified on all of
its shingles.

Zhu, Nargesian, Pu and Miller: LSH Ensemble (2016); Koslicki and Zabeti: Improving
MinHash via the Containment Index (2019).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm.tables import corpus_table, stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
TARGET_RECALL = 0.9999
#: Item samples up to this many rows are sent to every task; more are shuffled.
BROADCAST_ROWS = 100_000
#: ASCII characters that are neither letters nor digits.
SEPARATORS = r"[\x00-/:-@\[-`{-\x7f]+"


def shingled(rows: DataFrame, key: str, text_col: str) -> DataFrame:
    """``(key, shingle)`` with one row per shingle of each text that has any."""
    words = F.transform(F.filter(F.split(F.lower(text_col), SEPARATORS), lambda w: w != ""), lambda w: F.xxhash64(w))
    hashed = rows.where(F.col(text_col).isNotNull()).select(key, words.alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS),
                          lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(SHINGLE_WORDS)]))
    return hashed.select(key, F.explode(windows).alias("shingle"))


def sample_size(shingles: int, containment: float, recall: float) -> int:
    """Hash functions for items of up to ``shingles`` shingles: enough that half of the
    expected share of minima is found with the target recall."""
    hashes = 4
    while True:
        least = math.ceil(hashes * containment / 2)
        missed = sum(math.comb(hashes, k) * containment ** k * (1 - containment) ** (hashes - k) for k in range(least))
        if missed <= 1 - recall or hashes >= shingles:
            return min(hashes, shingles)
        hashes += 1


def item_samples(items: DataFrame, containment: float, recall: float) -> DataFrame:
    """``(item, shingle, needed)``: the minima of each item, and how many different ones
    a document must hold.  ``items`` has one row per item and distinct shingle."""
    sized = items.join(items.groupBy("item").agg(F.count("*").alias("size")), "item")
    partition = F.ceil(F.log2("size")).cast("int")
    hashes = F.element_at(F.array(*[F.lit(sample_size(1 << k, containment, recall)) for k in range(31)]), partition + 1)
    tried = sized.withColumn("function", F.explode(F.sequence(F.lit(1), hashes)))
    minima = tried.groupBy("item", "function").agg(F.min_by("shingle", F.xxhash64("shingle", "function")).alias("shingle"))
    chosen = minima.select("item", "shingle").distinct()
    needed = chosen.groupBy("item").agg(F.greatest(F.lit(1), F.floor(F.count("*") * containment / 2)).alias("needed"))
    return chosen.join(needed, "item")


def _small(rows: DataFrame) -> DataFrame:
    """Marked for broadcast if its counted size allows it."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", containment: float = CONTAINMENT,
                    recall: float = TARGET_RECALL) -> DataFrame:
    """``(id, item, containment)`` for each document and the items it contains.

    Containment is the share of an item's distinct five-word shingles found in the
    document.  Null texts, and items of fewer than five words, match nothing; rows
    without an id are left out.  Rows that repeat an id count as one document or item.
    Other columns are ignored."""
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("item is not null")
    shingles = stored(shingled(items, "item", "text").distinct(), "item-shingles")
    samples = stored(item_samples(shingles, containment, recall), "item-samples")
    hits = shingled(docs, "doc", "text").join(_small(samples), "shingle")
    candidates = (hits.groupBy("doc", "item", "needed").agg(F.count_distinct("shingle").alias("held"))
                  .where("held >= needed").select("doc", "item"))
    candidates = stored(candidates, "leak-candidates")

    found = shingled(docs.join(candidates.select("doc").distinct(), "doc", "left_semi"), "doc", "text")
    held = found.join(_small(shingles), "shingle").groupBy("doc", "item").agg(F.count_distinct("shingle").alias("held"))
    sizes = shingles.groupBy("item").agg(F.count("*").alias("size"))
    return (held.join(candidates, ["doc", "item"]).join(sizes, "item")
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), (F.col("held") / F.col("size")).alias("containment"))
            .where(F.col("containment") >= containment))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **search) -> DataFrame:
    """The documents that contain no item."""
    leaks = contained_items(docs, items, id_col=id_col, **search).select(id_col).distinct()
    return docs.join(leaks, id_col, "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return contained_items(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
