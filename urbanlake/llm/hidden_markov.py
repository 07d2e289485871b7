"""Language-model scoring with a hidden Markov model of words.

Each word is emitted by one of a few latent states, which follow each other by fixed
chances.  Baum-Welch trains them: every task runs the forward-backward recursion over
its texts and returns expected counts, Spark adds the counts up, and the driver turns
them into the next model.  A text's likelihood is exact, by the scaled forward
recursion over the whole text.

States emit the most frequent words by themselves and rarer ones through classes of
words with the same ending.  Within its class a rare word has a smoothed chance from
its count.  The frequent words are few enough to send to every task; counts of the
rest stay in a table that grows with the corpus and is joined to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm import spans
from urbanlake.llm.tables import corpus_table, stored

STATES = 8
ITERATIONS = 4
FREQUENT_WORDS = 50_000
ENDINGS = 1024
#: Training cuts longer texts here; scoring never does.
TRAINING_WORDS = 1024
SYMBOLS_AT_ONCE = 1_000_000
#: Stands for the end of a text; no word has this hash but by chance.
END = np.uint64(0x5EED0F7E87E4D000)


def _words(texts: spans.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end for each text, their ending classes, and bounds."""
    lowered = spans.LOWER[texts.data]
    words = spans.split(texts)
    hashes = spans.hash_spans(lowered, words.starts, words.ends)
    last = spans.hash_spans(lowered, np.maximum(words.ends - 2, words.starts), words.ends)
    at = words.bounds[1:]
    ending = np.insert((last % np.uint64(ENDINGS)).astype(np.int32), at, 0)
    return np.insert(hashes, at, END), ending, words.bounds + np.arange(len(words.bounds))


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, ending, count)`` over all texts, by the words' hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_words(texts)[:2] for _, _, texts in spans.chunks(batch.column("text"))]
            if parts:
                hashes, endings = (np.concatenate(p) for p in zip(*parts))
                words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(spans.to_signed(words)), pa.array(endings[first]), pa.array(counts)],
                                                 ["word", "ending", "count"])

    found = docs.select("text").mapInArrow(count, "word long, ending int, count long")
    return found.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("count").alias("count"))


@dataclass
class Lexicon:
    """The frequent words by hash, and what the corpus counts say of all words."""

    words: np.ndarray
    symbols: np.ndarray
    log_counts: np.ndarray
    tokens: int
    distinct: int
    log_classes: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, size: int) -> Lexicon:
        """Gathers at most ``size`` words and a row per ending, however many words there
        are: those above the step of a logarithmic scale of counts that leaves no more.
        Words seen once are never among them, so that every ending learns from rare words."""
        step = F.floor(16 * F.log2("count"))
        repeated = counts.where("count > 1")
        scale = repeated.groupBy(step.alias("step")).agg(F.count("*").alias("words")).toPandas().sort_values("step", ascending=False)
        chosen = scale["step"][scale["words"].cumsum() <= size].min() if len(scale) else None
        top = repeated.where(step >= (int(chosen) if chosen == chosen and chosen is not None else 1 << 30)).orderBy(F.desc("count"), "word").toPandas()
        ends = counts.groupBy("ending").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).toPandas()
        totals = np.zeros((2, ENDINGS))
        totals[:, ends["ending"]] = ends["tokens"], ends["words"]
        rest = totals.copy()
        np.subtract.at(rest[0], top["ending"].to_numpy(int), top["count"].to_numpy(float))
        np.subtract.at(rest[1], top["ending"].to_numpy(int), 1.0)
        hashes = top["word"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(hashes)
        return cls(hashes[order], order.astype(np.uint16), np.log10(top["count"].to_numpy(float) + 1)[order],
                   int(totals[0].sum()), int(totals[1].sum()), np.log10(rest.sum(0) + 1))

    @property
    def n_symbols(self) -> int:
        return len(self.words) + ENDINGS


def encoded(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(id, held_out, n_tokens, n_frequent, log_frequent, symbols, rare)`` per text:
    its states' symbols with 16 bits each, and the hashes of its rare words."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in spans.chunks(batch.column("text")):
                hashes, ending, bounds = _words(texts)
                at = np.minimum(np.searchsorted(lexicon.words, hashes), max(len(lexicon.words) - 1, 0))
                known = lexicon.words[at] == hashes if len(lexicon.words) else np.zeros(len(hashes), bool)
                symbols = (ending + len(lexicon.words)).astype(np.uint16)
                symbols[known] = lexicon.symbols[at[known]]
                logs = np.zeros(len(hashes))
                logs[known] = lexicon.log_counts[at[known]]
                rare = np.concatenate([[0], np.cumsum(~known)])[bounds]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[first:last], batch.column("held_out")[first:last], pa.array(np.diff(bounds)),
                     pa.array(spans.sums(known, bounds)), pa.array(spans.sums(logs, bounds)),
                     pa.array([symbols[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(spans.to_signed(hashes[~known])))],
                    ["id", "held_out", "n_tokens", "n_frequent", "log_frequent", "symbols", "rare"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"id {kind}, held_out boolean, n_tokens long, n_frequent long, log_frequent double, "
                                   "symbols binary, rare array<long>")


@dataclass
class Model:
    start: np.ndarray
    steps: np.ndarray
    emits: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray, steps: np.ndarray, start: np.ndarray) -> Model:
        """The model of expected counts; ``counts`` has a row per symbol.  Every state
        keeps a small share of the overall word frequencies, so nothing is impossible."""
        overall = counts.sum(1, keepdims=True) + 0.5
        emits = counts + 200 * overall / overall.sum()
        steps, start = steps + 1.0, start + 1.0
        return cls(start / start.sum(), steps / steps.sum(1, keepdims=True), emits / emits.sum(0))


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All symbols of the column, with each sequence's start and length, longest first."""
    texts = spans.as_texts(column)
    lengths = np.diff(texts.offsets) // 2
    order = np.argsort(-lengths, kind="stable")
    return np.frombuffer(texts.data.tobytes(), np.uint16), texts.offsets[:-1][order] // 2, lengths[order], order


def log_likelihood(model: Model, column: pa.Array) -> np.ndarray:
    """The log10 likelihood of each whole sequence, by the scaled forward recursion."""
    symbols, starts, lengths, order = _sequences(column)
    result = np.zeros(len(starts))
    active = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), "right")
    state = np.broadcast_to(model.start, (len(starts), len(model.start)))
    for t, n in enumerate(active):
        state = (state[:n] @ model.steps if t else state[:n]) * model.emits[symbols[starts[:n] + t]]
        scale = state.sum(1)
        state /= scale[:, None]
        result[:n] += np.log10(scale)
    unsorted = np.empty_like(result)
    unsorted[order] = result
    return unsorted


def expected_counts(model: Model, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                    n_symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over sequences sorted from the longest: expected uses of each
    symbol, step and start by each state."""
    k = len(model.start)
    active = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), "right")
    emits, steps = model.emits.astype(np.float32), model.steps.astype(np.float32)
    at = np.concatenate([[0], np.cumsum(active)])
    forward = np.empty((at[-1], k), np.float32)
    order = np.empty(at[-1], np.int64)
    scales = np.empty(at[-1], np.float32)
    for t, n in enumerate(active):
        here = slice(at[t], at[t + 1])
        order[here] = starts[:n] + t
        prior = forward[at[t - 1]:at[t - 1] + n] @ steps if t else model.start.astype(np.float32)
        forward[here] = prior * emits[symbols[order[here]]]
        scales[here] = forward[here].sum(1)
        forward[here] /= scales[here][:, None]
    moves = np.zeros((k, k))
    behind = np.ones((0, k), np.float32)
    for t in range(len(active) - 1, -1, -1):
        here = slice(at[t], at[t + 1])
        ahead = np.ones((active[t], k), np.float32)
        if len(behind):
            ahead[:len(behind)] = behind @ steps.T
            moves += forward[at[t]:at[t] + len(behind)].T.astype(float) @ behind
        behind = ahead * emits[symbols[order[here]]] / scales[here][:, None]
        forward[here] *= ahead
    used = symbols[order]
    counts = np.stack([np.bincount(used, forward[:, j], n_symbols) for j in range(k)], 1)
    return counts, moves * model.steps, forward[:active[0] if len(active) else 0].sum(0).astype(float)


def first_counts(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_symbols: int,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts to start from: a text is given to one state by its most used word."""
    owner = np.repeat(np.arange(len(starts)), lengths)
    used = symbols[spans.ranges(starts, lengths)].astype(np.int64)
    common = (used > 0) & (used < 64)
    favourite = np.bincount(owner[common] * 64 + used[common], minlength=64 * len(starts)).reshape(-1, 64).argmax(1)
    state = (spans.mix(favourite.astype(np.uint64)) % np.uint64(k)).astype(np.int64)
    counts = np.bincount(used * k + state[owner], minlength=n_symbols * k).reshape(-1, k).astype(float)
    sizes = np.bincount(state, lengths, k)
    return counts, np.diag(sizes) * 0.95 + sizes[:, None] * 0.05 / k, np.bincount(state, minlength=k).astype(float)


def train(rows: DataFrame, n_symbols: int, states: int = STATES, iterations: int = ITERATIONS) -> Model:
    """Baum-Welch over all ``symbols`` rows.  The driver gathers one row per symbol."""
    model: Model | None = None
    extra = states + 1
    for _ in range(iterations + 1):
        def expect(batches: Iterator[pa.RecordBatch], model: Model | None = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((n_symbols + extra, states))
            for batch in batches:
                symbols, starts, lengths, _ = _sequences(batch.column("symbols"))
                pieces = -(-lengths // TRAINING_WORDS)
                part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = np.repeat(starts, pieces) + part * TRAINING_WORDS
                lengths = np.minimum(np.repeat(lengths, pieces) - part * TRAINING_WORDS, TRAINING_WORDS)
                group = np.cumsum(lengths) // SYMBOLS_AT_ONCE
                for own in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(group)) + 1):
                    own = own[np.argsort(-lengths[own], kind="stable")]
                    data = symbols, starts[own], lengths[own], n_symbols
                    counts, steps, start = expected_counts(model, *data) if model else first_counts(*data, states)
                    total += np.vstack([counts, steps, start])
            used = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(total[used, j]) for j in range(states))],
                                             ["row", *(f"s{j}" for j in range(states))])

        sums = rows.select("symbols").mapInArrow(expect, "row int, " + ", ".join(f"s{j} double" for j in range(states)))
        found = sums.groupBy("row").agg(*(F.sum(f"s{j}").alias(f"s{j}") for j in range(states))).toPandas()
        total = np.zeros((n_symbols + extra, states))
        total[found["row"].to_numpy(int)] = found.drop(columns="row").to_numpy(float)
        model = Model.of_counts(total[:n_symbols], total[n_symbols:-1], total[-1])
    return model


def _likelihood(symbols: Column, model: Model, log_classes: np.ndarray) -> Column:
    """The states' log10 likelihood, less what rare words divide by in their classes."""
    def score(column: pa.Array) -> pa.Array:
        texts = spans.as_texts(column)
        used = np.frombuffer(texts.data.tobytes(), np.uint16).astype(np.int64) - (len(model.emits) - ENDINGS)
        rare = np.where(used >= 0, log_classes[np.maximum(used, 0)], 0.0)
        return pa.array(log_likelihood(model, column) - spans.sums(rare, texts.offsets // 2))

    return F.arrow_udf(score, "double")(symbols)


def scored(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
           states: int = STATES, iterations: int = ITERATIONS, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Train on the documents not held out and score all.

    Returns ``(id, held_out, n_tokens, n_known, train_tokens, base_score, score)``.  Words
    are runs without white space, in lower case for A to Z, and every text has one end.
    ``base_score`` is the text's log10 chance by smoothed word frequencies, ``score`` the
    model's.  A null text is empty; a null ``held_out`` means no.  Every row is scored by
    itself, also if it repeats another.  Other columns are ignored."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(word_counts(docs.where("not held_out")), "word-counts")
    lexicon = Lexicon.of(counts, frequent_words)
    rows = stored(encoded(docs, lexicon).withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    model = train(rows.where("not held_out"), lexicon.n_symbols, states, iterations)
    frequent = counts.sparkSession.createDataFrame(pa.table({"word": spans.to_signed(lexicon.words)}))
    rare_counts = counts.join(F.broadcast(frequent), "word", "left_anti").select("word", "count")
    rare = (rows.select("row", F.explode("rare").alias("word")).join(rare_counts, "word")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("log_rare")))
    rows = rows.select("id", "row", "held_out", "n_tokens", "n_frequent", "log_frequent",
                       _likelihood(F.col("symbols"), model, lexicon.log_classes).alias("states")).join(rare, "row", "left")
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    floor = float(np.log10(lexicon.tokens + lexicon.distinct + 1))
    return rows.select(F.col("id").alias(id_col), "held_out", "n_tokens",
                       (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
                       F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
                       (F.col("log_frequent") + log_rare - F.col("n_tokens") * floor).alias("base_score"),
                       (F.col("states") + log_rare).alias("score"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seventh document by a checksum of its id is held out."""
    docs = corpus_table(spark, data_dir, "documents")
    return scored(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
