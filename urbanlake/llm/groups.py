"""Finding groups of similar rows without forming all pairs.

Rows that share a bucket are compared inside one task, a bounded number at a time;
only a spanning set of links leaves it.  A bucket of any size is cut into blocks,
and every two blocks meet in a cell of their own, so no row is left out and no task
holds a whole hot bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlake.llm.tables import stored

CELL, BLOCK = "cell_", "block_"
#: Pairs gathered for one comparison.  There are fewer at first, as their links spare others.
COMPARED_PAIRS = 8192


def in_cells(rows: DataFrame, bucket: str, row_key: str, limit: int, details: DataFrame | None = None) -> DataFrame:
    """The rows of buckets with two rows or more, repeated for each cell they meet
    others in, and dealt to tasks by bucket and cell.  A cell has one or two blocks
    of about ``limit`` rows.  ``details`` has more columns for each ``row_key``, joined
    only to the rows that meet others."""
    size = F.count("*").over(Window.partitionBy(bucket))
    blocks = F.ceil(F.col("size_") / F.lit(limit)).cast("int")
    own = F.pmod(F.xxhash64(row_key, F.lit(7)), F.col("blocks_")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks_") - 1),
                        lambda other: F.least(other, BLOCK) * F.col("blocks_") + F.greatest(other, BLOCK))
    rows = rows.where(F.col(bucket).isNotNull()).withColumn("size_", size).where("size_ > 1")
    if details is not None:
        rows = rows.join(details, row_key)
    return (rows.withColumn("blocks_", blocks).withColumn(BLOCK, own)
            .withColumn(CELL, F.explode(meets)).drop("size_", "blocks_")
            .repartition(F.col(bucket), F.col(CELL)).sortWithinPartitions(bucket, CELL, row_key))


def whole_cells(batches: Iterator[pa.RecordBatch], bucket: str, rows: int = 4096) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete cells with about ``rows`` rows or one cell, and their bounds."""
    held: list[pa.RecordBatch] = []

    def cells(table: pa.Table) -> np.ndarray:
        change = np.zeros(len(table), bool)
        for name in (bucket, CELL):
            column = table.column(name).combine_chunks()
            column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
            change[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        return np.concatenate([[0], np.flatnonzero(change), [len(table)]])

    for batch in batches:
        held += [batch.slice(at, rows) for at in range(0, len(batch), rows)]
        if sum(map(len, held)) > rows:
            table = pa.Table.from_batches(held)
            bounds = cells(table)
            if len(bounds) > 2:
                yield table.slice(0, int(bounds[-2])), bounds[:-1]
                held = table.slice(int(bounds[-2])).to_batches()
    if sum(map(len, held)):
        table = pa.Table.from_batches(held)
        yield table, cells(table)


def link_rows(bounds: np.ndarray, similar: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first row of each row's group of linked rows.  ``similar`` compares row
    numbers pairwise; rows already known to be in one group are not compared."""
    root = np.arange(bounds[-1])
    left = np.arange(bounds[-1])
    last = np.repeat(bounds[1:], np.diff(bounds))
    step, compared = 1, 0
    while True:
        pairs, found = [], 0
        while len(left) and found <= min(compared, COMPARED_PAIRS):
            left = left[left + step < last[left]]
            apart = left[root[left] != root[left + step]]
            pairs.append((apart, apart + step))
            found += len(apart)
            step += 1
        if not found:
            return root
        compared += found
        first, second = (np.concatenate(side) for side in zip(*pairs))
        linked = similar(first, second)
        for a, b in zip(first[linked].tolist(), second[linked].tolist()):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        if linked.any():
            while not np.array_equal(root, further := root[root]):
                root = further


def links_within(rows: DataFrame, bucket: str, row_key: str, limit: int,
                 similar: Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]],
                 details: DataFrame | None = None, rows_at_once: int = 4096) -> DataFrame:
    """Links ``(a, b)`` of keys that join all similar rows of each bucket.
    ``similar`` gets a table of rows and returns the comparison of its row numbers."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_cells(batches, bucket, rows_at_once):
            root = link_rows(bounds, similar(table))
            linked = np.flatnonzero(root != np.arange(len(root)))
            keys = table.column(row_key)
            yield from pa.table({"a": keys.take(root[linked]), "b": keys.take(linked)}).to_batches()

    kind = rows.schema[row_key].dataType.simpleString()
    return in_cells(rows, bucket, row_key, limit, details).mapInArrow(compare, f"a {kind}, b {kind}")


def components(links: DataFrame, name: str) -> DataFrame:
    """Rows ``(key, root)``: every key of a link with the least key it is connected to.

    Links turn into stars around the least key: each round first moves a key's larger
    neighbours, then its smaller ones, to the least neighbour.  The number of rounds
    grows with the logarithm of a group's size; each is stored, so that it is neither
    repeated nor lost.  Joins merge sorted rows, so that no round holds neighbours in the
    memory of Spark's driver."""
    def least_neighbour(sides: DataFrame) -> DataFrame:
        return sides.groupBy("u").agg(F.min("v").alias("m"))

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), name)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = least_neighbour(both).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u <> v").distinct()
        least = least_neighbour(larger)
        smaller = larger.join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
        after = stored(smaller.where("u <> v").distinct(), name)
        both_ways = after.select("u").intersect(after.select(F.col("v").alias("u")))
        if both_ways.isEmpty() and after.groupBy("u").count().where("count > 1").isEmpty():
            break
        edges = after
    roots = after.select(F.col("v").alias("key"), F.col("v").alias("root")).distinct()
    return after.select(F.col("u").alias("key"), F.col("v").alias("root")).unionByName(roots)
