"""Numbers for the ids that models use as categories, kept as a table.

The numbering is built by grouping and joined to the readings, so that millions of ids
never gather on the driver, and training and scoring share the stored numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.operators.keys import places_within


def number_categories(domains: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """``(domain, column_name, value, rows, category_index)`` for every non-null value of
    each domain's columns: 0 for the one with most rows, ties in text order."""
    counts = []
    for domain, (rows, columns) in domains.items():
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
        counts.append(rows.select(pairs.alias("p")).select("p.*").where("value is not null").groupBy("column_name", "value")
                      .agg(F.count("*").alias("rows")).select(F.lit(domain).alias("domain"), "*"))
    numbered = places_within(reduce(DataFrame.unionByName, counts), ["domain", "column_name"],
                             [F.col("rows").desc(), F.col("value").asc()], "category_index")
    return numbered.withColumn("category_index", F.col("category_index") - 1)


def encode_categories(rows: DataFrame, numbering: DataFrame, domain: str, columns: tuple[str, ...]) -> DataFrame:
    """Add ``<column>_idx`` by the stored numbering.  Values that it lacks share the
    column's next free index; null stays null."""
    own = numbering.where(F.col("domain") == domain)
    free = {r.column_name: r.n for r in own.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    for column in columns:
        known = own.where(F.col("column_name") == column).select(F.col("value").alias(column), F.col("category_index").alias("_known"))
        index = F.when(F.col(column).isNotNull(), F.coalesce("_known", F.lit(free.get(column, 0)).cast("long")))
        rows = rows.join(known, column, "left").withColumn(f"{column}_idx", index).drop("_known")
    return rows
