"""Hard-negative mining: for an anchor and a positive, similar vectors of other labels.

Scores are inner products.  Rows are kept in buckets of like length, and each bucket has
its vectors' coordinates, scaled to unit length, in sorted lists.  An anchor first meets a
few rows of a bucket; the scores found there bound what is still wanted from the rest.
With that bound, the anchor's focus coordinates (its largest ones) each leave a range of
values that a wanted vector can have.  Only vectors inside all ranges are verified by their
exact scores.

Anchors are dealt out in groups, and each group meets each bucket in a task of its own, so
neither side is ever held whole.  Bounds only skip rows that cannot be among the results.
They skip most rows in a few dimensions or for nearly parallel vectors; in many dimensions
with low scores, such as 64 with a cosine of 0.3, they skip none, and all are verified.

Teflioudi, Gemulla and Mykytiuk: LEMP, Fast Retrieval of Large Entries in a Matrix Product
(2015).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlake.llm.tables import stored

POSITIVES, NEGATIVES = 5, 10
#: Least and greatest score of a hard negative, in hundredths of the positive's score.
BAND = (30, 90)
BUCKET_ROWS = 2048
ANCHOR_ROWS = 512
FOCUS = 6
FIRST_ROWS = 256
ROUNDING = 1e-9


def usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``(id, label, vector)`` of the rows without a null or non-finite part."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))


class Bucket:
    """Rows of like length with their scaled coordinates in sorted lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors**2).sum(1))
        self.longest, self.shortest = lengths.max(), lengths.min()
        self.scaled = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """The rows that may score ``least`` or more with the anchor."""
        length = math.sqrt(anchor @ anchor)
        reach = length * (self.longest if least > 0 else self.shortest)
        cosine = least / reach - ROUNDING if reach else (1.0 if least > 0 else -1.0)
        if cosine > 1 or (not reach and least > 0):
            return np.zeros(0, np.int64)
        inside = np.zeros(len(self.ids), np.int8)
        if cosine <= -1:
            return np.arange(len(inside))
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        angle = math.acos(cosine)
        for place in focus.tolist():
            if place not in self.lists:
                order = np.argsort(self.scaled[:, place], kind="stable")
                self.lists[place] = order, self.scaled[order, place]
            order, values = self.lists[place]
            own = math.acos(max(-1.0, min(1.0, anchor[place] / length)))
            low, high = math.cos(min(math.pi, own + angle)), math.cos(max(0.0, own - angle))
            first, last = np.searchsorted(values, [low - ROUNDING, high + ROUNDING])
            inside[order[first:last]] += 1
        return np.flatnonzero(inside == len(focus))


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by lesser id."""
    if len(scores) > 4 * count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))[:count]


def _wanted(scores: np.ndarray, count: int, low: float, high: float) -> float:
    """A bound that ``count`` of the scores within the limits reach, or the lower limit."""
    inside = scores[(scores >= low) & (scores <= high)]
    return max(low, np.partition(inside, len(inside) - count)[len(inside) - count]) if len(inside) >= count else low


def _matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows; missing last coordinates are zero."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(sizes), max(width, sizes.max(initial=0))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
    return rows


def search(anchors: DataFrame, buckets: DataFrame, same_label: bool, count: int, band: tuple[int, int]) -> DataFrame:
    """``(anchor, limit, id, score)``: for each anchor the ``count`` best rows of its own
    label; or, for each of its ``limits``, of other labels with scores in the band."""
    low_share, high_share = band

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(left) and len(right):
            asked = _matrix(left.column("vector"))
            bucket = Bucket(*(right.column(c).to_numpy() for c in ("id", "label")), _matrix(right.column("vector"), asked.shape[1]))
            asked = np.pad(asked, ((0, 0), (0, bucket.vectors.shape[1] - asked.shape[1])))
            labels, ids = left.column("label").to_numpy(), left.column("id").to_numpy()
            limits = left.column("limits").to_pylist()
            start = 100.0 * (bucket.vectors[:FIRST_ROWS] @ asked.T)
            for k, anchor in enumerate(asked):
                fits = (bucket.labels == labels[k]) if same_label else (bucket.labels != labels[k])
                if same_label:
                    fits &= bucket.ids != ids[k]
                    bands = [(0.0, -math.inf, math.inf)]
                else:
                    bands = [(x, low_share * x, high_share * x) for x in limits[k]]
                first = start[fits[:FIRST_ROWS], k]
                least = min(_wanted(first, count, low, high) for _, low, high in bands)
                rows = np.flatnonzero(fits) if least == -math.inf else bucket.candidates(anchor, least / 100)
                rows = rows[fits[rows]]
                scores = bucket.vectors[rows] @ anchor
                for limit, low, high in bands:
                    near = np.flatnonzero((100 * scores >= low) & (100 * scores <= high))
                    near = near[best(scores[near], bucket.ids[rows[near]], count)]
                    found.append((np.full(len(near), ids[k]), np.full(len(near), limit), bucket.ids[rows[near]], scores[near]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.float64(), pa.int64(), pa.float64()))],
                        ["anchor", "limit", "id", "score"])

    met = anchors.groupBy("bucket", "part").cogroup(buckets.groupBy("bucket", "part")).applyInArrow(
        compare, "anchor long, limit double, id long, score double")
    ranked = Window.partitionBy("anchor", "limit").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count)


def in_buckets(rows: DataFrame, bucket_rows: int) -> tuple[DataFrame, int]:
    """The rows with the number of their bucket, those of like length together, and how
    many buckets there are.  Equal lengths are told apart by id, so that none is large."""
    rows = rows.withColumn("length", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    wanted = max(1, math.ceil(rows.count() / bucket_rows))
    dealt = rows.repartitionByRange(wanted, "length", F.xxhash64("id")).withColumn("bucket", F.spark_partition_id())
    dealt = stored(dealt.drop("length"), "vectors")
    return dealt, (dealt.agg(F.max("bucket")).first()[0] or 0) + 1


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   band: tuple[int, int] = BAND) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows for which ``is_anchor`` holds, a condition on the id.  Their
    positives are the ``positives`` best-scoring other rows of the same label.  For each
    positive the ``negatives`` best rows of other labels are returned whose scores lie in
    the band, given in hundredths of the positive's score and with both ends included.
    Higher scores come first, ties by lesser id; ids are whole numbers.

    Rows with a null id, label or vector, or with a null or non-finite coordinate, take no
    part.  A shorter vector counts as zero in the coordinates it lacks.  Rows that repeat
    an id are one vector: the one with the least label and coordinates.  Other columns are
    ignored.  Without anchors or positives nothing is returned."""
    rows = usable(vectors, id_col, vector_col, label_col)
    single = rows.groupBy(F.col("id").cast("long").alias("id")).agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rows, buckets = in_buckets(single, BUCKET_ROWS)
    asked = stored(rows.join(vectors.where(is_anchor).select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi"), "anchors")
    parts = max(1, math.ceil(asked.count() / ANCHOR_ROWS))
    everywhere = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def dealt(anchors: DataFrame) -> DataFrame:
        return anchors.select("id", "label", "vector", "limits", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"),
                              F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))

    no_limit = F.array().cast("array<double>")
    found = stored(search(dealt(asked.withColumn("limits", no_limit)), everywhere, True, positives, band), "positives")
    limits = found.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("limits"))
    hard = search(dealt(asked.join(limits, "id")), everywhere, False, negatives, band)
    pairs = found.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("limit"))
    return hard.join(pairs, ["anchor", "limit"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("limit").alias("positive_score"), F.col("score").alias("negative_score"))
