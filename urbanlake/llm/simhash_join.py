"""SimHash near-dedup: group documents whose 64-bit fingerprints nearly agree.

Fingerprints that differ in at most three bits are to be linked.  Cut into two halves,
one half of such a pair differs in one bit at most.  So each fingerprint is indexed
under every variant of a half with one bit deleted, and similar ones share a variant:
an equality join finds them, and counting the differing bits verifies them.

What two fingerprints of one variant may still differ in lies in the other half.  A
variant that many share is therefore split by the same rule on what is left, at most
twice.  After that only 11 bits are free, so that no bucket can hold over 2,048
different fingerprints, however many near copies there are.

Manku, Jain and Das Sarma: Detecting Near-Duplicates for Web Crawling (2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlake.llm import spans
from urbanlake.llm.groups import CELL, components, link_rows, whole_cells
from urbanlake.llm.tables import corpus_table, stored

SHINGLE_WORDS = 3
HASH_SEED = 42
DISTANCE = 3
BITS = 64
#: A variant shared by more fingerprints is split further, while bits are left to split by.
BUCKET_ROWS = 1024
LEAST_SPLIT_BITS = 16


def joined_words(texts: spans.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts in lower case (A to Z) with one space after each, the start
    and end of every word there, and the bounds of each text's words."""
    words = spans.split(texts)
    lengths = words.ends - words.starts
    padded = np.append(spans.LOWER[texts.data], np.uint8(32))
    data = padded[spans.ranges(words.starts, lengths + 1)]
    ends = np.cumsum(lengths + 1) - 1
    data[ends] = 32
    return data, ends - lengths, ends, words.bounds


def text_fingerprints(texts: spans.Texts) -> np.ndarray:
    """The SimHash of each text's word shingles, repeats included: a bit is set if more
    than half of the shingles' hashes have it.  A text without words has zero."""
    data, starts, ends, bounds = joined_words(texts)
    counts = np.diff(bounds)
    shingles = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    first = spans.ranges(bounds[:-1], shingles)
    last = np.minimum(first + SHINGLE_WORDS, np.repeat(bounds[1:], shingles)) - 1
    raw, digest = data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], HASH_SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())),
                         np.uint64, len(first))
    result = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(shingles)
    if len(filled):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        cuts = (np.cumsum(shingles) - shingles)[filled]
        set_bits = np.add.reduceat(bits, cuts, axis=0, dtype=np.int64)
        majority = np.packbits(2 * set_bits > shingles[filled, None], axis=1)
        result[filled] = majority.view(">u8").ravel()
    return result


def simhash(text: Column) -> Column:
    """The fingerprint of a text as a signed 64-bit number; a null text has no words."""
    def prints(column: pa.Array) -> pa.Array:
        parts = [text_fingerprints(texts) for _, _, texts in spans.chunks(column)]
        return pa.array(spans.to_signed(np.concatenate([np.zeros(0, np.uint64), *parts])))

    return F.arrow_udf(prints, "long")(text)


def one_bit_deleted(bucket: Column, free: Column, bits: int) -> Column:
    """The ``bits`` variants of the free bits of a fingerprint: each half with one bit
    deleted, as the number of a bucket, and the other half, which stays free."""
    half = bits // 2
    low = free.bitwiseAND(F.lit((1 << half) - 1))
    high = F.shiftrightunsigned(free, half).bitwiseAND(F.lit((1 << half) - 1))
    return F.array(*[
        F.struct(F.xxhash64(bucket, F.lit(side * half + k), part.bitwiseAND(F.lit(~(1 << k)))).alias("bucket"), rest.alias("free"))
        for side, (part, rest) in enumerate([(low, high), (high, low)]) for k in range(half)])


def shared_variants(prints: DataFrame) -> DataFrame:
    """``(bucket, print)`` for different fingerprints that share a variant with others."""
    level, bits, found = prints.select("print", F.lit(0).cast("long").alias("bucket"), F.col("print").alias("free")), BITS, []
    while True:
        variants = level.select("print", F.explode(one_bit_deleted(F.col("bucket"), F.col("free"), bits)).alias("v")).select("print", "v.*")
        size = F.count("*").over(Window.partitionBy("bucket"))
        shared = stored(variants.withColumn("size", size).where("size > 1"), "simhash-variants")
        large = shared.where(F.col("size") > BUCKET_ROWS)
        if bits == LEAST_SPLIT_BITS or large.isEmpty():
            return reduce(DataFrame.unionByName, [*found, shared.select("bucket", "print")])
        found.append(shared.where(F.col("size") <= BUCKET_ROWS).select("bucket", "print"))
        level, bits = large.select("print", "bucket", "free"), bits // 2


def near_prints(buckets: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of a bucket within the distance."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_cells(batches, "bucket"):
            prints = table.column("print").to_numpy()
            root = link_rows(bounds, lambda a, b: np.bitwise_count((prints[a] ^ prints[b]).view(np.uint64)) <= distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[root[linked]]), pa.array(prints[linked])], ["a", "b"])

    dealt = buckets.withColumn(CELL, F.lit(0)).repartition("bucket").sortWithinPartitions("bucket", "print")
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is the SimHash of the text's three-word shingles in 16 hexadecimal
    digits, and ``component_id`` the least id that can be reached over fingerprints that
    differ in at most three bits.  Null and empty texts, and those of white space only,
    have the fingerprint zero and are linked like any other.  Rows that repeat an id are
    rows of their own.  A row without an id gets the component's least id, which is null
    if no row there has one.  Other columns are ignored."""
    prints = stored(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("print")), "simhash-prints")
    classes = stored(prints.groupBy("print").agg(F.min("id").alias("least")), "simhash-classes")
    groups = components(near_prints(shared_variants(classes.select("print"))), "simhash-groups").withColumnRenamed("key", "print")
    linked = classes.join(groups.hint("merge"), "print")
    names = linked.groupBy("root").agg(F.min("least").alias("reached"))
    reached = classes.join(groups.join(names.hint("merge"), "root").select("print", "reached").hint("merge"), "print", "left").select(
        "print", F.coalesce("reached", "least").alias("component_id"))
    return prints.join(reached.hint("merge"), "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_copies(corpus_table(spark, data_dir, "documents"))
