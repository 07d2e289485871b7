"""Periodic run detection: passages in which a few words repeat again and again.

A run is a stretch of words with a smallest period, at least three periods long, that no
neighbouring word extends.  Texts are compressed first: pairs of neighbouring symbols that
a text repeats become new symbols, the most frequent ones first, until no pair repeats.
Whatever a new symbol stands for occurs in many places but is examined once.

Any run crosses the boundary between the two parts of exactly one smallest symbol that
holds it, or one between the symbols left in the end.  So only boundaries are examined.
At one, a run's larger side repeats its first or last words one period away; the places
where these words recur give the possible periods, and the number of equal words in both
directions gives the run.  Runs found inside a symbol are then moved to all its places,
and overlapping parts of one run merge.

Larsson and Moffat: Off-line Dictionary-Based Compression (2000).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlake.llm import spans

LEAST_WORDS = 24
LEAST_REPEATS = 3
#: Possible periods that are measured at once.
MEASURED = 1 << 20
STEP = np.uint64(0xD1342543DE82EF95)

RUNS = pa.struct([("n_words", pa.int64()),
                  ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))), ("text", pa.string())])
RUNS_DDL = "n_words long, runs array<struct<start:long,length:long,period:long>>, text string"


def _repeated(values: np.ndarray) -> np.ndarray:
    """How often each value occurs; 0 for those that occur once."""
    bits = max(8, int(2 * len(values)).bit_length())
    slots = (values >> np.uint64(64 - bits)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slots, minlength=1 << bits)[slots] > 1)
    counts = np.zeros(len(values), np.int64)
    _, which, times = np.unique(values[maybe], return_inverse=True, return_counts=True)
    counts[maybe] = np.where(times > 1, times, 0)[which]
    return counts


def compressed(words: np.ndarray, bounds: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places between the symbols left in each text, and for every place of a new
    symbol of ``least_words`` words or more: the symbol, and ``(start, middle, end)``."""
    symbols, starts = words, np.arange(len(words))
    ends = starts + 1
    final = np.zeros(len(words), bool)
    final[bounds[1:][np.diff(bounds) > 0] - 1] = True
    names, places = [np.zeros(0, np.uint64)], [np.zeros((0, 3), np.int64)]
    while len(symbols) > 1:
        pairs = spans.mix(symbols[:-1] * STEP + symbols[1:])
        inner = np.flatnonzero(~final[:-1])
        times = _repeated(pairs[inner])
        rank = np.zeros(len(symbols) + 1, np.uint64)
        rank[inner + 1] = np.where(times > 0, np.minimum(times, (1 << 20) - 1).astype(np.uint64) << np.uint64(44) | pairs[inner] >> np.uint64(20), 0)
        peaks = np.flatnonzero((rank[1:-1] > 0) & (rank[1:-1] >= rank[:-2]) & (rank[1:-1] >= rank[2:]))
        if not len(peaks):
            break
        # A word that repeats itself gives equal neighbouring pairs; every other one is taken.
        order = np.arange(len(peaks))
        opens = np.append(True, np.diff(peaks) > 1)
        peaks = peaks[(order - np.maximum.accumulate(np.where(opens, order, 0))) % 2 == 0]
        long = peaks[ends[peaks + 1] - starts[peaks] >= least_words]
        names.append(pairs[long])
        places.append(np.stack([starts[long], starts[long + 1], ends[long + 1]], 1))
        symbols = symbols.copy()
        symbols[peaks] = pairs[peaks]
        ends[peaks], final[peaks] = ends[peaks + 1], final[peaks + 1]
        keep = np.ones(len(symbols), bool)
        keep[peaks + 1] = False
        symbols, starts, ends, final = symbols[keep], starts[keep], ends[keep], final[keep]
    return starts[1:][~final[:-1]], np.concatenate(names), np.concatenate(places)


class Passages:
    """Names for all passages of 1, 2, 4 ... words that a text repeats.  Equal passages
    have equal names; one that occurs once has none, which is 0."""

    def __init__(self, words: np.ndarray):
        self.names = [words]
        width, active = 1, np.arange(len(words))
        while len(active):
            names, last = np.zeros(len(words), np.uint64), self.names[-1]
            active = active[active + width < len(words)]
            active = active[last[active + width] != 0]
            joined = spans.mix(last[active] * STEP + last[active + width])
            twice = _repeated(joined) > 0
            active = active[twice]
            names[active] = joined[twice]
            self.names.append(names)
            width *= 2

    def equal_words(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """How many words, at most ``most``, agree from the two places on, or before them."""
        count = np.zeros(len(left), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            names, width = self.names[k], 1 << k
            check = np.flatnonzero(count + width <= most)
            while len(check):
                step = count[check] if forward else -count[check] - width
                name = names[left[check] + step]
                check = check[(name != 0) & (name == names[right[check] + step])]
                count[check] += width
                check = check[count[check] + width <= most[check]]
        return count


def crossing_runs(passages: Passages, windows: np.ndarray, least_words: int, repeats: int) -> np.ndarray:
    """``(window, start, end, period)`` of the runs inside windows ``(start, middle, end)``
    that cross the middle."""
    size = len(passages.names[0])
    found = [np.zeros((0, 4), np.int64)]
    level = (least_words // 6).bit_length() - 1
    low, high = 1, 4 << level
    while level < len(passages.names):
        names, width = passages.names[level], 1 << level
        active = np.flatnonzero(names)
        order = np.argsort(names[active], kind="stable")
        value = names[active][order]
        group = np.cumsum(np.append(False, value[1:] != value[:-1])) if len(value) else np.zeros(0, np.int64)
        places = active[order]
        key = group * (size + 1) + places
        group_of = np.zeros(size, np.int64)
        group_of[places] = group
        for forward in (True, False):
            at = windows[:, 1] if forward else windows[:, 1] - width
            which = np.flatnonzero((at >= windows[:, 0]) & (at + width <= windows[:, 2]))
            which = which[names[at[which]] != 0]
            at = at[which]
            least = at + low if forward else np.maximum(at - high + 1, windows[which, 0])
            past = np.minimum(at + high, windows[which, 2] - width + 1) if forward else at - low + 1
            base = group_of[at] * (size + 1)
            first = np.searchsorted(key, base + least)
            many = np.maximum(np.searchsorted(key, base + past) - first, 0)
            cuts = np.searchsorted(np.cumsum(many), np.arange(MEASURED, many.sum() + MEASURED, MEASURED), "left") + 1
            begin = 0
            for end in np.minimum(cuts, len(many)).tolist():
                if end > begin:
                    own = np.repeat(np.arange(begin, end), many[begin:end])
                    period = np.abs(places[spans.ranges(first[begin:end], many[begin:end])] - at[own])
                    window = which[own]
                    start, middle, last = windows[window].T
                    left = middle if forward else middle - period
                    right = left + period
                    run_end = right + passages.equal_words(left, right, last - right, True)
                    run_start = left - passages.equal_words(left, right, left - start, False)
                    long = run_end - run_start >= np.maximum(least_words, repeats * period)
                    found.append(np.stack([window, run_start, run_end, period], 1)[long])
                begin = max(begin, end)
        level, low, high = level + 1, high, 2 * high
    return np.unique(np.concatenate(found), axis=0)


def merged(runs: np.ndarray) -> np.ndarray:
    """Runs ``(start, end, period)`` by start: parts that overlap by a period become one,
    and of equal stretches the one with the smallest period stays."""
    if not len(runs):
        return runs
    start, end, period = runs[np.lexsort((runs[:, 0], runs[:, 2]))].T
    offset = np.cumsum(np.append(False, period[1:] != period[:-1])) * (end.max() + 1)
    reach = np.maximum.accumulate(end + offset)
    opens = np.flatnonzero(np.append(True, (start + offset)[1:] > reach[:-1] - period[1:]))
    whole = np.stack([start[opens], np.maximum.reduceat(end, opens), period[opens]], 1)
    whole = whole[np.lexsort((whole[:, 2], whole[:, 1], whole[:, 0]))]
    whole = whole[np.append(True, (whole[1:, :2] != whole[:-1, :2]).any(1))]
    return whole[np.lexsort((whole[:, 2], whole[:, 0]))]


def runs_of(words: np.ndarray, bounds: np.ndarray, least_words: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> np.ndarray:
    """All runs ``(start, end, period)`` in texts given by hashes of their words."""
    if not len(words):
        return np.zeros((0, 3), np.int64)
    words = spans.mix(words + spans.mix(np.repeat(np.arange(1, len(bounds), dtype=np.uint64), np.diff(bounds))))
    between, symbols, places = compressed(words, bounds, least_words)
    passages = Passages(words)
    text = np.searchsorted(bounds, between, "right") - 1
    runs = crossing_runs(passages, np.stack([bounds[text], between, bounds[text + 1]], 1), least_words, repeats)[:, 1:]
    if len(symbols):
        order = np.argsort(symbols, kind="stable")
        firsts = np.flatnonzero(np.append(True, np.diff(symbols[order]) != 0))
        many = np.diff(np.append(firsts, len(order)))
        once = places[order[firsts]]
        inside = crossing_runs(passages, once, least_words, repeats)
        rule = inside[:, 0]
        moved = places[order[spans.ranges(firsts[rule], many[rule])], 0] - np.repeat(once[rule, 0], many[rule])
        inside = np.repeat(inside[:, 1:], many[rule], axis=0)
        inside[:, :2] += moved[:, None]
        runs = np.concatenate([runs, inside])
    return merged(runs)


def _joined(texts: spans.Texts, words: spans.Spans, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    starts, ends = words.starts[kept], words.ends[kept]
    bounds = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
    space = np.ones(len(starts), np.int64)
    space[bounds[:-1][np.diff(bounds) > 0]] = 0
    lengths = ends - starts + space
    data = texts.data[spans.ranges(starts - space, lengths)]
    places = np.concatenate([[0], np.cumsum(lengths)])
    data[places[:-1][space == 1]] = 32
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(places[bounds].astype(np.int32).tobytes()), pa.py_buffer(data.tobytes()))


def repeat_runs(text: Column, least_words: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> Column:
    """A struct ``(n_words, runs, text)`` for a text.

    ``runs`` lists every run of ``least_words`` words and ``repeats`` periods or more as
    ``(start, length, period)`` in words from 0, by start and period.  ``text`` has the
    words left after each run keeps its first period only, with one space between them.
    A null text has no words.  Words are separated by ASCII white space."""
    if repeats < 3 or least_words < 6:
        raise ValueError("runs need three repeats and six words at least")

    def detect(column: pa.Array) -> pa.Array:
        parts = []
        for _, _, texts in spans.chunks(column):
            words = spans.split(texts)
            runs = runs_of(spans.hash_spans(texts.data, words.starts, words.ends), words.bounds, least_words, repeats)
            start, end, period = runs.T
            covered = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(covered, start + period, 1)
            np.add.at(covered, end, -1)
            text_of = np.searchsorted(words.bounds, start, "right") - 1
            listed = pa.StructArray.from_arrays([pa.array(c) for c in (start - words.bounds[text_of], end - start, period)], ["start", "length", "period"])
            offsets = np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(pa.array(offsets), listed),
                 _joined(texts, words, np.cumsum(covered[:-1]) == 0)], ["n_words", "runs", "text"]))
        return pa.concat_arrays(parts) if parts else pa.array([], RUNS)

    return F.arrow_udf(detect, RUNS_DDL)(text)


def strongest(runs: Column) -> Column:
    """The run with most repeats, length over period; ties go to the first."""
    def better(best: Column, run: Column) -> Column:
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)


def document_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """One row ``(id, n_words, runs, text)`` per row of ``docs``, as ``repeat_runs`` gives
    them.  Null and repeated ids stay as they are; other columns are ignored."""
    return docs.select(F.col(id_col), repeat_runs(F.col(text_col), **limits).alias("found")).select(id_col, "found.*")
