"""Quality rules: reject documents whose text compresses too well or too badly.

Repeated lines, tables of the same words and keyword spam shrink to almost
nothing under zstandard; encoded data and random characters hardly shrink at
all.  Ordinary prose lies between, in a band that depends on the length, since
a compressor has little to refer back to in a short text.  The whole document
is measured, and so are its fixed chunks, because a page of good prose can hide
a long repetitive or unreadable part.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm import spans
from urbanlake.llm.tables import corpus_table, unused_name

#: From this many bytes of UTF-8: the lowest and highest compressed share.
BANDS = ((0, 0.0, float("inf")), (128, 0.32, 1.05), (512, 0.26, 0.80), (2048, 0.20, 0.74), (8192, 0.15, 0.70))
CHUNK_BYTES = 4096
BAD_CHUNK_SHARE = 0.25
LEVEL = 3

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
NEW_LINE = np.zeros(256, bool)
NEW_LINE[10] = True
FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80
WORD_CHAR = FIRST_BYTE & ~spans.WHITE_SPACE

VERDICT = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                     ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
                     ("kept", pa.bool_()), ("ratio", pa.float64()), ("bad_chunks", pa.int64()),
                     ("n_chunks", pa.int64())])
VERDICT_DDL = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, kept boolean, ratio double, bad_chunks long, n_chunks long")


def _repeats(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of values found earlier in the same text, and of all found twice or more."""
    key = spans.mix(values + spans.mix(owner.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, every = np.zeros((2, len(key)), bool)
    later[order[1:][same]] = True
    every[order[1:][same]] = every[order[:-1][same]] = True
    return later, every


def _counts(texts: spans.Texts) -> dict[str, np.ndarray]:
    data, offsets = texts.data, texts.offsets
    words = spans.split(texts)
    lines = spans.split(texts, NEW_LINE)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    owner = lines.owner()[filled]
    later, _ = _repeats(owner, spans.hash_spans(data, lines.starts[filled], lines.ends[filled]))

    windows, bounds = spans.shingles(spans.hash_spans(data, words.starts, words.ends), words.bounds, 3)
    owner_of_window = np.repeat(np.arange(len(texts)), np.diff(bounds))
    _, repeated = _repeats(owner_of_window, windows)
    first_word = (np.arange(len(windows)) - bounds[owner_of_window] + words.bounds[owner_of_window])[repeated]
    covered = np.zeros(len(words.starts), bool)
    for k in range(3):
        covered[first_word + k] = True
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": spans.sums(WORD_CHAR[data], offsets),
        "n_symbols": spans.sums(SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(owner[later], minlength=len(texts)),
        "n_repeat_words": spans.sums(covered, words.bounds),
    }


def _ratio(compressor: zstandard.ZstdCompressor, data: bytes) -> float:
    return len(compressor.compress(data)) / len(data) if data else 0.0


def _outside(size: int, ratio: float, bands: Sequence[tuple[int, float, float]]) -> bool:
    _, low, high = max(b for b in bands if b[0] <= size)
    return not low <= ratio <= high


def judge(text: Column, min_words: int = 50, bands: Sequence[tuple[int, float, float]] = BANDS,
          chunk_bytes: int = CHUNK_BYTES, bad_chunk_share: float = BAD_CHUNK_SHARE) -> Column:
    """A struct of counts, compression figures and the verdict ``kept`` for a text.

    ``base_failed``: fewer than ``min_words`` words, or more than half of them in
    three-word windows that the text repeats.  Otherwise the text is kept if its
    compressed share lies in its length's band and the chunks that leave theirs hold
    at most ``bad_chunk_share`` of its bytes.  The last chunk may be shorter than the
    others.  A null text counts as empty and fails.
    """
    def verdicts(column: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        parts = []
        for _, _, texts in spans.chunks(column):
            found = _counts(texts)
            failed = (found["n_words"] < min_words) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
            ratios, bad, cuts, kept = [], [], [], []
            for i, fail in enumerate(failed):
                data = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes()
                ratio = _ratio(compressor, data)
                pieces = [data[p:p + chunk_bytes] for p in range(0, len(data), chunk_bytes)]
                shares = [_ratio(compressor, piece) for piece in pieces] if len(pieces) > 1 else [ratio] * len(pieces)
                wrong = [len(piece) for piece, share in zip(pieces, shares) if _outside(len(piece), share, bands)]
                ratios.append(ratio)
                bad.append(len(wrong))
                cuts.append(len(pieces))
                kept.append(not fail and not _outside(len(data), ratio, bands)
                            and sum(wrong) <= bad_chunk_share * len(data))
            columns = [*found.values(), failed, kept, ratios, bad, cuts]
            parts.append(pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, VERDICT, strict=True)], fields=list(VERDICT)))
        return pa.concat_arrays(parts) if parts else pa.array([], VERDICT)

    return F.arrow_udf(verdicts, VERDICT_DDL)(text)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """One row per document with its counts and verdict; other columns are ignored."""
    return docs.select(F.col(id_col), judge(F.col(text_col), **rules).alias("verdict")).select(id_col, "verdict.*")


def keep_good(docs: DataFrame, text_col: str = "text", **rules) -> DataFrame:
    """The documents that pass, with all their columns."""
    verdict = unused_name(docs, "verdict")
    judged = docs.withColumn(verdict, judge(F.col(text_col), **rules)["kept"])
    return judged.where(F.col(verdict)).drop(verdict)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report(corpus_table(spark, data_dir, "documents"))
