"""Byte-level BPE encoding and decoding with the rank file of a public tokenizer.

A text is cut by the tokenizer's pattern, and each piece starts as single bytes.
A segment tree over the byte positions holds the leftmost pair of lowest rank at
its root.  A merge joins that pair and corrects the tree at the pair and at its
live neighbours, one path of logarithmic length each.  Distinct pieces are encoded
once per task, thousands of short ones side by side, each with a tree of its own.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm import spans
from urbanlake.llm.tables import corpus_table

RANK_FILE = "byte_bpe_50k.tiktoken"
OTHER, LETTER, NUMBER, SPACE = range(4)
#: Code points with the Unicode property White_Space.
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SIDE_BY_SIDE_BYTES = 64
CACHED_PIECES = 1_000_000
FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    majors = {"L": LETTER, "N": NUMBER}
    kinds = np.array([majors.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    kinds[SPACES] = SPACE
    return kinds


@dataclass
class Vocabulary:
    """Byte strings by rank, and the rank of every pair that makes one of them."""

    data: np.ndarray
    offsets: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    kinds: np.ndarray = field(default_factory=character_kinds)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        size = max(ranks.values()) + 1
        by_rank = [b""] * size
        for token, rank in ranks.items():
            by_rank[rank] = token
        found = sorted((ranks[t[:k]] * size + ranks[t[k:]], rank) for t, rank in ranks.items()
                       for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        pairs, merged = np.array(found, np.int64).reshape(-1, 2).T
        return cls(np.frombuffer(b"".join(by_rank), np.uint8), np.cumsum([0, *map(len, by_rank)]),
                   np.array([ranks[bytes([b])] for b in range(256)], np.int64),
                   np.ascontiguousarray(pairs), np.ascontiguousarray(merged))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def pair_ranks(self, left: np.ndarray, right: np.ndarray, none: int) -> np.ndarray:
        """The rank of each joined pair, or ``none`` where the vocabulary lacks it."""
        wanted = left * len(self) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], none)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the ids, and how many each has."""
        lengths = self.offsets[ids + 1] - self.offsets[ids]
        return self.data[spans.ranges(self.offsets[ids], lengths)], lengths


def pieces(texts: spans.Texts, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where the pattern's matches begin, and the bounds per text.

    The pattern takes English contractions, then runs of letters, of numbers or of
    other characters, each with one space before it, and white space without the
    one character that the next piece may need."""
    data = texts.data
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    at = np.flatnonzero(FIRST_BYTE[data])
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = kinds[chars]
    cuts = np.searchsorted(at, texts.offsets)
    edge = np.zeros(len(chars) + 1, bool)
    edge[cuts] = True
    first = edge.copy()
    first[1:-1] |= kind[1:] != kind[:-1]

    runs = np.flatnonzero(first)
    ends = runs[1:]
    spaced = ends[(kind[runs[:-1]] == SPACE) & ~edge[ends]]
    first[spaced - 1] = True
    first[spaced[chars[spaced - 1] == 0x20]] = False

    quotes = np.flatnonzero((chars[:-1] == 0x27) & first[:-2] & first[1:-1] & ~edge[1:-1] & (kind[1:] == LETTER))
    if len(quotes):
        one = chars[quotes + 1]
        after = quotes + 2
        inside = (after < len(chars)) & ~edge[after]
        two = np.where(inside, chars[np.minimum(after, len(chars) - 1)], 0)
        single = np.isin(one, [ord(c) for c in "stmd"])
        double = ~single & np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])
        first[quotes[single | double] + 1] = False
        rest = np.concatenate([quotes[single] + 2, quotes[double] + 3])
        rest = rest[rest < len(chars)]
        rest = rest[(kind[rest] == LETTER) | first[rest]]
        first[rest] = True
    starts = np.flatnonzero(first[:-1])
    return at[starts], np.searchsorted(starts, cuts)


def merge_side_by_side(tokens: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Encode the rows of ``tokens`` (single-byte ids, padded to a power of two).
    Returns all final ids, row after row, and how many each row has."""
    rows, width = tokens.shape
    none = len(vocabulary)
    big = none * width
    place = np.arange(width)
    live = place < lengths[:, None]
    after = np.where(place + 1 < lengths[:, None], place + 1, -1).ravel()
    before = np.tile(place - 1, rows)
    tokens = tokens.ravel()
    tree = np.full((rows, 2 * width), big, np.int64)
    paired = after.reshape(rows, width) >= 0
    flat = np.flatnonzero(paired.ravel())
    rank = vocabulary.pair_ranks(tokens[flat], tokens[flat + 1], none)
    leaves = np.full(rows * width, big, np.int64)
    leaves[flat] = np.where(rank < none, rank * width + flat % width, big)
    tree[:, width:] = leaves.reshape(rows, width)
    node = width
    while node > 1:
        tree[:, node // 2:node] = np.minimum(tree[:, node:2 * node:2], tree[:, node + 1:2 * node:2])
        node //= 2
    tree, live = tree.ravel(), live.ravel()

    def put(row: np.ndarray, position: np.ndarray, value: np.ndarray | int) -> None:
        base, at = row * 2 * width, position + width
        tree[base + at] = value
        for _ in range(width.bit_length() - 1):
            at >>= 1
            tree[base + at] = np.minimum(tree[base + 2 * at], tree[base + 2 * at + 1])

    def score(row: np.ndarray, position: np.ndarray, following: np.ndarray) -> np.ndarray:
        base = row * width
        joined = vocabulary.pair_ranks(tokens[base + position], tokens[base + np.maximum(following, 0)], none)
        return np.where((following >= 0) & (joined < none), joined * width + position, big)

    row = np.arange(rows)
    while True:
        best = tree[row * 2 * width + 1]
        row, best = row[best < big], best[best < big]
        if not len(row):
            break
        base, left = row * width, best % width
        right = after[base + left]
        following, previous = after[base + right], before[base + left]
        tokens[base + left] = best // width
        live[base + right] = False
        after[base + left] = following
        has = following >= 0
        before[(base + following)[has]] = left[has]
        put(row, right, big)
        put(row, left, score(row, left, following))
        has = previous >= 0
        put(row[has], previous[has], score(row[has], previous[has], left[has]))
    return tokens[live], live.reshape(rows, width).sum(1)


def merge_one(piece: bytes, vocabulary: Vocabulary, ranks: dict[int, int]) -> list[int]:
    """Encode one long piece with the same tree, kept in plain lists."""
    size = len(vocabulary)
    tokens = [int(vocabulary.byte_ids[b]) for b in piece]
    n = len(tokens)
    width = 1 << max(n - 1, 1).bit_length()
    big = (size + 1) * width
    after, before = [*range(1, n), -1], [*range(-1, n - 1)]

    def score(left: int, right: int) -> int:
        rank = ranks.get(tokens[left] * size + tokens[right]) if right >= 0 else None
        return big if rank is None else rank * width + left

    tree = [big] * width + [score(i, after[i]) for i in range(n)] + [big] * (width - n)
    for k in range(width - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])

    def put(at: int, value: int) -> None:
        at += width
        tree[at] = value
        while at > 1:
            at >>= 1
            tree[at] = min(tree[2 * at], tree[2 * at + 1])

    while tree[1] < big:
        rank, left = divmod(tree[1], width)
        right = after[left]
        tokens[left] = rank
        after[left] = after[right]
        if after[right] >= 0:
            before[after[right]] = left
        put(right, big)
        put(left, score(left, after[left]))
        if before[left] >= 0:
            put(before[left], score(before[left], left))
        tokens[right] = -1
    return [t for t in tokens if t >= 0]


@dataclass
class Encoder:
    """Encodes texts; remembers the pieces it has met, up to a bounded number."""

    vocabulary: Vocabulary
    known: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    known_at: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    known_lengths: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    known_ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ranks: dict[int, int] | None = None

    def encode(self, texts: spans.Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the bounds of each text's."""
        starts, bounds = pieces(texts, self.vocabulary.kinds)
        if not len(starts):
            return np.zeros(0, np.int64), bounds
        ends = np.append(starts[1:], len(texts.data))
        keys = spans.hash_spans(texts.data, starts, ends)
        distinct, example, which = np.unique(keys, return_index=True, return_inverse=True)
        self._learn(texts.data, distinct, starts[example], ends[example])
        at = np.searchsorted(self.known, distinct)[which]
        lengths = self.known_lengths[at]
        ids = self.known_ids[spans.ranges(self.known_at[at], lengths)]
        return ids, np.concatenate([[0], np.cumsum(lengths)])[bounds]

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.known) > CACHED_PIECES:
            self.known, self.known_ids = self.known[:0], self.known_ids[:0]
            self.known_at, self.known_lengths = self.known_at[:0], self.known_lengths[:0]
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
            new = self.known[at] != keys
            keys, starts, ends = keys[new], starts[new], ends[new]
        sizes = ends - starts
        order, counts, ids = [], [], []
        width = 2
        while width <= SIDE_BY_SIDE_BYTES:
            rows = np.flatnonzero((sizes <= width) & ((sizes > width // 2) | (width == 2)))
            for part in np.array_split(rows, len(rows) // 50_000 + 1):
                if len(part):
                    inside = np.minimum(starts[part, None] + np.arange(width), len(data) - 1)
                    got, n = merge_side_by_side(self.vocabulary.byte_ids[data[inside]], sizes[part], self.vocabulary)
                    order.append(part)
                    ids.append(got)
                    counts.append(n)
            width *= 2
        long = np.flatnonzero(sizes > SIDE_BY_SIDE_BYTES)
        if len(long):
            if self.ranks is None:
                self.ranks = dict(zip(self.vocabulary.pairs.tolist(), self.vocabulary.merged.tolist()))
            got = [merge_one(data[starts[i]:ends[i]].tobytes(), self.vocabulary, self.ranks) for i in long]
            order.append(long)
            ids += [np.array(g, np.int64) for g in got]
            counts.append(np.array([len(g) for g in got]))
        if not order:
            return
        lengths = np.concatenate(counts)
        at = len(self.known_ids) + np.cumsum(lengths) - lengths
        known = np.concatenate([self.known, keys[np.concatenate(order)]])
        sort = np.argsort(known)
        self.known = known[sort]
        self.known_at = np.concatenate([self.known_at, at])[sort]
        self.known_lengths = np.concatenate([self.known_lengths, lengths])[sort]
        self.known_ids = np.concatenate([self.known_ids, *ids])


def rank_path(tokenizer_dir: str | None = None, rank_file: str = RANK_FILE) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], rank_file)


def count_tokens(text: Column, vocabulary: Vocabulary) -> Column:
    """The number of tokens of a text; a null text has none."""
    encoders: list[Encoder] = []

    def count(column: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(Encoder(vocabulary))
        parts = [np.diff(encoders[0].encode(texts)[1]) for _, _, texts in spans.chunks(column)]
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return F.arrow_udf(count, "long")(text)


def token_ids(text: Column, vocabulary: Vocabulary) -> Column:
    """The ids of a text as ``array<int>``; a null text gives an empty array."""
    encoders: list[Encoder] = []

    def encode(column: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(Encoder(vocabulary))
        parts = []
        for _, _, texts in spans.chunks(column):
            ids, bounds = encoders[0].encode(texts)
            parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return F.arrow_udf(encode, "array<int>")(text)


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that an array of ids stands for; a null array gives none."""
    def decode(column: pa.Array) -> pa.Array:
        rows = (np.asarray(row if row is not None else [], np.int64) for row in column.to_pylist())
        return pa.array([vocabulary.decode(row)[0].tobytes() for row in rows], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


DIGEST = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode a text and decode its ids: a struct of the number of tokens and the
    SHA-256 of the ids (little-endian, 32 bits each) and of the decoded bytes."""
    encoders: list[Encoder] = []

    def digest(column: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(Encoder(vocabulary))
        counts, hashes, back = [], [], []
        for _, _, texts in spans.chunks(column):
            ids, bounds = encoders[0].encode(texts)
            data, lengths = vocabulary.decode(ids)
            ends = np.concatenate([[0], np.cumsum(lengths)])[bounds]
            raw, data = memoryview(ids.astype("<u4").view(np.uint8)), memoryview(data)
            counts.append(np.diff(bounds))
            hashes += [hashlib.sha256(raw[4 * a:4 * b]).hexdigest() for a, b in zip(bounds, bounds[1:])]
            back += [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends, ends[1:])]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                                           pa.array(hashes, pa.string()), pa.array(back, pa.string())],
                                          fields=list(DIGEST))

    return F.arrow_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


def tokenize(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its token ids; other columns are ignored."""
    return docs.select(F.col(id_col), token_ids(F.col(text_col), vocabulary).alias("token_ids"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    vocabulary = Vocabulary.read(rank_path(tokenizer_dir))
    return (corpus_table(spark, data_dir, "documents")
            .select("doc_id", round_trip(F.col("text"), vocabulary).alias("tokens")).select("doc_id", "tokens.*"))
