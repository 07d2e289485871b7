"""Token counts: totals per source, language and tokenizer version, kept by deltas.

Each batch of changes adds one small table of signed sums: inserted documents count
up, deleted ones down, and a revised count is a deletion and an insertion.  Totals
are the sum over committed batches, so a change never recounts the corpus.  A batch
is committed once: repeating it, after a lost driver or a doubtful answer, changes
nothing, because readers take one finished attempt of each batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm.bpe import Vocabulary, count_tokens, rank_path
from urbanlake.llm.tables import corpus_table, stored
from urbanlake.session import scratch_path

KEYS = ("source", "lang", "tokenizer")
TOTALS_DDL = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


class TokenTotals:
    """Totals under one folder of shared storage: ``<batch>/<attempt>/*.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def committed(self) -> dict[str, str]:
        """The folder that counts for each committed batch."""
        jvm, hadoop = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/*/*/_SUCCESS")
        done = sorted(str(s.getPath().getParent()) for s in pattern.getFileSystem(hadoop).globStatus(pattern) or [])
        return {path.rsplit("/", 2)[1]: path for path in reversed(done)}

    def commit(self, batch: str, inserted: Sequence[DataFrame] = (), deleted: Sequence[DataFrame] = ()) -> bool:
        """Add a batch, unless one of that name is committed.  Rows have the key columns
        and ``n_tokens``, where null counts as 0; other columns are ignored.  Names are
        letters, digits, dots, dashes and underscores.  Returns whether it was added."""
        if not batch.replace("-", "").replace("_", "").replace(".", "").isalnum():
            raise ValueError(f"not a batch name: {batch!r}")
        if batch in self.committed():
            return False
        signed = [rows.select(*KEYS, F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"), F.lit(sign).alias("sign"))
                  for sign, side in ((1, inserted), (-1, deleted)) for rows in side]
        if signed:
            sums = (reduce(DataFrame.unionByName, signed).groupBy(*KEYS)
                    .agg(F.sum("sign").cast("long").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens")))
        else:
            sums = self.spark.createDataFrame([], TOTALS_DDL)
        sums.write.parquet(f"{self.folder}/{batch}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per key, without keys that have no documents left."""
        paths = list(self.committed().values())
        deltas = self.spark.read.schema(TOTALS_DDL).parquet(*paths) if paths else self.spark.createDataFrame([], TOTALS_DDL)
        return (deltas.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
                .where((F.col("n_docs") != 0) | (F.col("n_tokens") != 0)))


def counted(docs: DataFrame, vocabulary: Vocabulary, tokenizer: str) -> DataFrame:
    """Each document's source, language and number of tokens; a null text has none."""
    return docs.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"),
                       count_tokens(F.col("text"), vocabulary).alias("n_tokens"))


def corpus_token_totals(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                        first: str = "byte_bpe_50k", other: str = "byte_bpe_multi_50k") -> DataFrame:
    """Count all documents with one tokenizer, then move those in other languages than
    English to a multilingual one: the second batch deletes their first counts and
    inserts the new ones."""
    docs = corpus_table(spark, data_dir, "documents")
    totals = TokenTotals(spark, scratch_path(spark, "token-totals"))
    counts = stored(counted(docs, Vocabulary.read(rank_path(tokenizer_dir, f"{first}.tiktoken")), first), "token-counts")
    totals.commit("load", inserted=[counts])
    foreign = F.coalesce(F.col("lang") != "en", F.lit(True))
    again = counted(docs.where(foreign), Vocabulary.read(rank_path(tokenizer_dir, f"{other}.tiktoken")), other)
    totals.commit("multilingual", inserted=[again], deleted=[counts.where(foreign)])
    return totals.totals()
