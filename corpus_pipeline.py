"""Prepare a corpus for training: clean, deduplicate, decontaminate and tokenize.

Each stage takes the documents that the one before it kept, written as Parquet.
``run`` applies all of them to the table ``documents`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm.bpe import Vocabulary, rank_path, tokenize
from urbanlake.llm.decontamination import drop_contaminated
from urbanlake.llm.jaccard_join import keep_one_of_each
from urbanlake.llm.line_dedup import drop_repeated_lines
from urbanlake.llm.quality import keep_good
from urbanlake.llm.tables import corpus_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeated lines go, and with them documents that have nothing else."""
    kept = drop_repeated_lines(docs).where(F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones stays."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return drop_contaminated(docs, corpus_table(spark, data_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return tokenize(docs, Vocabulary.read(rank_path()))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
