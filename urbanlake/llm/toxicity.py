"""Toxicity: predict how severe a text is on an ordered scale.

Cumulative-link regression models the chance that a text is worse than each grade
as a logistic curve of one score.  All thresholds share the same weights, so the
few examples of each grade teach the same words.  Features are sparse: how often
each hashed word and word beginning occurs, of those that are more frequent in
toxic than in other texts, against the root of how many such features a text has.
The expected severity is the sum of the chances of passing each threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm import spans
from urbanlake.llm.tables import corpus_table

FEATURE_BITS = 18
BEGINNING_BYTES = (4, 6)
FEATURES = 1 + len(BEGINNING_BYTES)
#: At most this many labelled documents are gathered to fit the model.
TRAINING_DOCS = 6000
TELLING_RATE = 2.0
LEAST_TEXTS = 4
#: Toxic texts are rare, so a text is flagged from this chance on.
ALARM = 0.2


def word_features(texts: spans.Texts) -> tuple[np.ndarray, np.ndarray]:
    """A row per word with its feature numbers, and the bounds of each text."""
    lowered = spans.LOWER[texts.data]
    words = spans.split(spans.Texts(lowered, texts.offsets), spans.NOT_ALPHANUMERIC)
    hashes = [spans.hash_spans(lowered, words.starts, words.ends)]
    for size in BEGINNING_BYTES:
        start = spans.hash_spans(lowered, words.starts, np.minimum(words.ends, words.starts + size))
        hashes.append(spans.mix(start + np.uint64(size)))
    hashes = np.stack(hashes, 1)
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), words.bounds


def telling_features(features: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Marks the features that occur in a larger share of toxic than of other texts."""
    pairs = np.repeat(np.arange(len(toxic)) << FEATURE_BITS, np.diff(bounds) * FEATURES)
    pairs |= features.ravel()
    pairs.sort()
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
    owner, seen = pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)
    bad = np.bincount(seen[toxic[owner]], minlength=1 << FEATURE_BITS)
    good = np.bincount(seen[~toxic[owner]], minlength=1 << FEATURE_BITS)
    return (bad >= LEAST_TEXTS) & (bad * max((~toxic).sum(), 1) > TELLING_RATE * (good + 0.5) * max(toxic.sum(), 1))


def severity_grades(features: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, tells: np.ndarray,
                    grades: int = 3) -> np.ndarray:
    """Order the toxic texts of a labelled sample into grades 1, 2, ... in equal parts,
    by how large a share of their words tells; other texts are 0."""
    share = spans.sums(tells[features].any(1), bounds) / np.maximum(np.diff(bounds), 1)
    result = np.zeros(len(toxic), np.int64)
    if toxic.any():
        cuts = np.quantile(share[toxic], np.arange(1, grades) / grades)
        result[toxic] = 1 + np.searchsorted(cuts, share[toxic], "left")
    return result


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Weights shared by all thresholds; ``cuts[k]`` parts grade k from k + 1."""

    weights: np.ndarray
    cuts: np.ndarray
    used: np.ndarray

    def score(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        hits = spans.sums(self.used[features].sum(1), bounds)
        return spans.sums(self.weights[features].sum(1), bounds) / np.sqrt(np.maximum(hits, 1))

    def above(self, score: np.ndarray) -> np.ndarray:
        """The chance of a grade above each threshold, a column per threshold."""
        return _chance(score[:, None] - self.cuts)


def fit_ordinal(features: np.ndarray, bounds: np.ndarray, grades: np.ndarray, used: np.ndarray,
                steps: int = 400, rate: float = 0.2, shrink: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood of the grades by gradient steps with Adam's step sizes.
    Only features marked in ``used`` get a weight."""
    levels = int(grades.max(initial=0))
    model = OrdinalModel(np.zeros(1 << FEATURE_BITS), np.arange(levels) * 0.5 + 2.0, used)
    if not levels:
        return OrdinalModel(model.weights, np.array([40.0]), used)
    hits = used[features]
    counts = spans.sums(hits.sum(1), bounds)
    owner = np.repeat(np.arange(len(grades)), counts)
    scale = (1 / np.sqrt(np.maximum(counts, 1)))[owner]
    flat = features[hits]
    first, second = np.zeros((2, len(model.weights) + levels))
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        above = model.above(np.bincount(owner, model.weights[flat] * scale, len(grades)))
        padded = np.hstack([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))])
        slope = padded * (1 - padded)
        upper, lower = slope[rows, grades], slope[rows, grades + 1]
        likely = np.maximum(padded[rows, grades] - padded[rows, grades + 1], 1e-12)
        by_score = (upper - lower) / likely / len(rows)
        by_cut = np.zeros(levels + 2)
        np.add.at(by_cut, grades, -upper / likely / len(rows))
        np.add.at(by_cut, grades + 1, lower / likely / len(rows))
        by_weight = np.bincount(flat, by_score[owner] * scale, len(model.weights)) - shrink * model.weights
        gradient = np.concatenate([by_weight, by_cut[1:-1]])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        move = rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        model.weights = model.weights + move[:-levels]
        model.cuts = np.maximum.accumulate(model.cuts + move[-levels:])
    return model


def fit_severity(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS, id_col: str = "doc_id",
                 text_col: str = "text", toxic_col: str = "toxic") -> OrdinalModel:
    """Fit on at most ``max_docs`` labelled documents, chosen by a hash of their id.
    Rows without an id or a label are left out; without toxic examples every text
    gets a severity near zero."""
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(toxic_col).isNotNull())
              .select(F.col(id_col).alias("id"), (F.col(toxic_col) > 0).alias("toxic"))
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(max_docs))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def featurize(batches):
        for batch in batches:
            column = batch.column("text")
            for first, last, part in spans.chunks(column):
                found, bounds = word_features(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").cast(pa.string())[first:last], batch.column("toxic")[first:last],
                     pa.ListArray.from_arrays(pa.array(FEATURES * bounds, pa.int32()), pa.array(found.ravel(), pa.int32()))],
                    ["id", "toxic", "features"])

    sample = (texts.join(F.broadcast(chosen), "id")
              .mapInArrow(featurize, "id string, toxic boolean, features array<int>").toArrow().sort_by("id"))
    lists = sample.column("features").combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    features = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False) // FEATURES)]).astype(np.int64)
    toxic = np.array(sample.column("toxic").to_pylist(), bool)
    tells = telling_features(features, bounds, toxic)
    return fit_ordinal(features, bounds, severity_grades(features, bounds, toxic, tells), tells)


def severity(text: Column, model: OrdinalModel) -> Column:
    """A struct with the expected severity, the most likely grade and whether the text
    is flagged as toxic.  A null or empty text is scored without words."""
    kind = pa.struct([("expected_severity", pa.float64()), ("grade", pa.int32()), ("toxic", pa.bool_())])

    def predict(column: pa.Array) -> pa.Array:
        parts = [model.above(model.score(*word_features(texts))) for _, _, texts in spans.chunks(column)]
        above = np.vstack(parts) if parts else np.zeros((0, 1))
        edges = np.hstack([np.ones((len(above), 1)), above, np.zeros((len(above), 1))])
        return pa.StructArray.from_arrays(
            [pa.array(above.sum(1)), pa.array(np.argmax(edges[:, :-1] - edges[:, 1:], 1), pa.int32()),
             pa.array(above[:, 0] >= ALARM)], fields=list(kind))

    return F.arrow_udf(predict, "expected_severity double, grade int, toxic boolean")(text)


def score_severity(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its severity; other columns are ignored."""
    return docs.select(F.col(id_col), severity(F.col(text_col), model).alias("found")).select(id_col, "found.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = corpus_table(spark, data_dir, "documents")
    return score_severity(docs, fit_severity(docs, corpus_table(spark, data_dir, "labels")))
