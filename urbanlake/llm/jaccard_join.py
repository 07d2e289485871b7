"""N-gram Jaccard join: all documents that share most of their word sequences.

A document is the set of its five-word shingles.  Comparing all pairs is out of the
question, so the join follows chosen paths.  Each run deals the documents out by one
sampled shared token, their least shingle under the run's hash.  Buckets that stay
large are split again by further sampled tokens, until they are small enough to
compare everything in them.  Similar documents part in a run with a known chance, and
the runs repeat until the target recall.

Small buckets are compared by sketches; what they link is then verified on the whole
shingle sets.  Documents with the same words count as one while joining.

Christiani, Pagh and Thorup: Scalable and Robust Set Similarity Join (2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm import spans
from urbanlake.llm.groups import BLOCK, components, in_cells, links_within, whole_cells
from urbanlake.llm.tables import corpus_table, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.999
SKETCH = 64
MAX_SPLITS = 4
BUCKET_ROWS = 4096
COMPARED_SETS = 256


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with the target recall, even if
    its bucket was split each time.  A split samples ``1 / similarity`` tokens, so such a
    pair stays together in one bucket on average, and a dense group hardly multiplies."""
    together = 1.0
    for _ in range(MAX_SPLITS):
        together = 1 - math.exp(-together)
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity * together))


def _multipliers(count: int, seed: int) -> np.ndarray:
    return spans.mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def word_shingles(texts: spans.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes and bounds per text, and two fingerprints of its word sequence.
    Words are runs of letters and digits, in lower case for A to Z."""
    lowered = spans.LOWER[texts.data]
    words = spans.split(spans.Texts(lowered, texts.offsets), spans.NOT_ALPHANUMERIC)
    hashes = spans.hash_spans(lowered, words.starts, words.ends)
    place = (np.arange(len(hashes)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))).astype(np.uint64)
    marks = [spans.sums(spans.mix(spans.mix(hashes + np.uint64(seed)) + place), words.bounds) for seed in (1, 2)]
    shingles, bounds = spans.shingles(hashes, words.bounds, SHINGLE_WORDS)
    return shingles, bounds, *marks


def _fingerprints(first: np.ndarray, second: np.ndarray) -> pa.Array:
    raw = np.stack([first, second], 1).astype(np.uint64).tobytes()
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(first), [None, pa.py_buffer(raw)]).cast(pa.binary())


def sketched(docs: DataFrame, runs: int) -> DataFrame:
    """``(id, same, runs, sketch)`` for documents with words: the fingerprint of their
    words, the bucket of each run, and 64 short minima."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_run, by_place = _multipliers(runs, 1), _multipliers(SKETCH, 2)
        for batch in batches:
            for first, last, texts in spans.chunks(batch.column("text")):
                shingles, bounds, one, two = word_shingles(texts)
                filled = np.diff(bounds) > 0
                if not filled.any():
                    continue
                starts = bounds[:-1][filled]
                keys = np.stack([np.minimum.reduceat(spans.mix(shingles * m), starts) for m in by_run], 1)
                keys = spans.mix(keys + np.arange(runs, dtype=np.uint64))
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                minima = np.stack([np.minimum.reduceat(short * np.uint32(m >> np.uint64(32) | np.uint64(1)) + np.uint32(m & np.uint64(0xFFFFFFFF)), starts)
                                   for m in by_place], 1)
                minima = (minima * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)
                rows = len(starts)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id")[first:last].filter(pa.array(filled)),
                    _fingerprints(one[filled], two[filled]),
                    pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * runs, pa.int32()), pa.array(spans.to_signed(keys.ravel()))),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * SKETCH), rows, [None, pa.py_buffer(minima.tobytes())]).cast(pa.binary()),
                ], ["id", "same", "runs", "sketch"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, same binary, runs array<long>, sketch binary")


def _minima(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SKETCH)


def _next_buckets(bucket: Column, sketch: Column, tokens: float) -> Column:
    """Split a bucket by sampled tokens: a document's buckets one level down."""
    def split(buckets: pa.Array, sketches: pa.Array) -> pa.Array:
        keys = buckets.to_numpy(zero_copy_only=False).view(np.uint64)
        place = np.arange(SKETCH, dtype=np.uint64)
        token = spans.mix(keys[:, None] + place * np.uint64(0x9E3779B97F4A7C15))
        chosen = token < np.uint64(tokens / SKETCH * 2**64)
        below = spans.mix(token + _minima(sketches))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(chosen.sum(1))]), pa.int32()),
                                        pa.array(spans.to_signed(below[chosen])))

    return F.arrow_udf(split, "array<long>")(bucket, sketch)


def small_buckets(classes: DataFrame, tokens: float) -> DataFrame:
    """``(bucket, same, sketch)``: documents dealt out by sampled tokens, run by run and
    split by split.  Buckets still large after the last split keep all their rows."""
    level = classes.select("same", F.explode("runs").alias("bucket"))
    found = []
    for split in range(MAX_SPLITS + 1):
        sizes = level.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        level = stored(level.join(sizes, "bucket"), "jaccard-buckets")
        large = level.where(F.col("size") > BUCKET_ROWS)
        if split == MAX_SPLITS or large.isEmpty():
            found.append(level.select("bucket", "same"))
            break
        found.append(level.where(F.col("size") <= BUCKET_ROWS).select("bucket", "same"))
        level = (large.join(classes.select("same", "sketch"), "same")
                 .select("same", F.explode(_next_buckets(F.col("bucket"), F.col("sketch"), tokens)).alias("bucket")))
    return reduce(DataFrame.unionByName, found).join(classes.select("same", "sketch"), "same")


def _alike_sketches(table: pa.Table, least: int):
    minima = _minima(table.column("sketch"))

    def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        parts = range(0, max(len(a), 1), 65_536)
        return np.concatenate([(minima[a[p:p + 65_536]] == minima[b[p:p + 65_536]]).sum(1) >= least for p in parts])

    return similar


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[column] > 1
    owner, column = owner[common], (np.cumsum(count > 1) - 1)[column[common]]
    result = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 8192
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[lo:hi], column[lo:hi] - first] = 1
        result += part @ part.T
    return result


def verified(members: DataFrame, similarity: float) -> DataFrame:
    """Compare the whole shingle sets of each candidate group.  Returns rows
    ``(a, b, links)``: class ``b`` is linked to class ``a`` of its group, and
    ``links`` documents of other classes were found similar to it in that cell."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_cells(batches, "root", COMPARED_SETS):
            shingles = table.column("shingles").combine_chunks()
            sets = [np.frombuffer(s, np.uint64) for s in shingles.to_pylist()]
            sizes = np.array([len(s) for s in sets])
            block, copies = table.column(BLOCK).to_numpy(), table.column("copies").to_numpy()
            first, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
            for lo, hi in zip(bounds, bounds[1:]):
                shared, n = _shared(sets[lo:hi]), sizes[lo:hi]
                alike = shared >= similarity * (n[:, None] + n - shared) - 1e-6 * (n[:, None] + n)
                np.fill_diagonal(alike, False)
                if block[lo:hi].min() != block[lo:hi].max():
                    alike &= block[lo:hi, None] != block[None, lo:hi]
                links[lo:hi] = alike @ copies[lo:hi]
                reach = np.arange(hi - lo)
                while True:
                    least = np.minimum(reach, np.where(alike, reach, hi - lo).min(1))
                    least = np.minimum(least, least[least])
                    if np.array_equal(least, reach):
                        break
                    reach = least
                first[lo:hi] = lo + reach
            keep = np.flatnonzero(links > 0)
            keys = table.column("same")
            yield from pa.table({"a": keys.take(first[keep]), "b": keys.take(keep), "links": links[keep]}).to_batches()

    cells = in_cells(members, "root", "same", COMPARED_SETS)
    return cells.mapInArrow(compare, "a binary, b binary, links long")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``(same, shingles)``: the sorted shingle set of each document, eight bytes each."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in spans.chunks(batch.column("text")):
                shingles, bounds, one, two = word_shingles(texts)
                sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([_fingerprints(one, two), pa.array(sets, pa.binary())], ["same", "shingles"])

    return docs.select("text").mapInArrow(gather, "same binary, shingles binary")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """One row ``(id, class_id, n_links)`` per document.

    ``class_id`` is the least id among the documents it is connected to by links of
    Jaccard similarity ``similarity`` or more, and ``n_links`` counts the other
    documents it is linked to, copies included.  A null text, or one without words, is
    similar to nothing.  Rows without an id get a null class and no links.  Rows that
    repeat an id count as copies.  Other columns are ignored."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(sketched(docs.where("id is not null and text is not null"), runs_needed(similarity, recall)), "jaccard-sketches")
    classes = stored(sketches.groupBy("same").agg(F.min("id").alias("least"), F.count("*").alias("copies"),
                                                  F.first("runs").alias("runs"), F.first("sketch").alias("sketch")), "jaccard-classes")
    least = math.floor(SKETCH * similarity - 4 * math.sqrt(SKETCH * similarity * (1 - similarity)))
    links = links_within(small_buckets(classes, 1 / similarity), "bucket", "same", BUCKET_ROWS, lambda table: _alike_sketches(table, least))
    groups = components(links, "jaccard-candidates").select(F.col("key").alias("same"), "root")
    chosen = groups.join(classes.select("same", "copies", "least"), "same")
    texts = docs.join(chosen.select(F.col("least").alias("id")).distinct(), "id", "left_semi")
    sets = shingle_sets(texts).groupBy("same").agg(F.first("shingles").alias("shingles"))
    found = stored(verified(chosen.join(sets, "same").select("root", "same", "copies", "shingles"), similarity), "jaccard-links")
    counts = found.groupBy(F.col("b").alias("same")).agg(F.sum("links").alias("links"))
    roots = components(found.select("a", "b"), "jaccard-classes").select(F.col("key").alias("same"), "root")
    linked = roots.join(classes.select("same", "least"), "same")
    names = linked.groupBy("root").agg(F.min("least").alias("class_id"))
    linked = linked.join(names, "root").join(counts, "same").select("same", "class_id", "links")
    members = classes.select("same", "least", "copies").join(linked, "same", "left").select(
        "same", F.coalesce("class_id", "least").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    with_words = sketches.select("id", "same").join(members, "same").select("id", "class_id", "n_links")
    without = docs.select("id").join(sketches.select("id"), "id", "left_anti").select(
        "id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return with_words.unionByName(without).withColumnRenamed("id", id_col)


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **join) -> DataFrame:
    """The documents without those whose group of similar ones has a lesser id."""
    spare = similar_documents(docs, id_col, text_col, **join).where(F.col("class_id") < F.col(id_col)).select(id_col)
    return docs.join(spare, id_col, "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_documents(corpus_table(spark, data_dir, "documents"))
