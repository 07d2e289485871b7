"""Secret scans: known formats, and strings that are too random to be written by hand.

Passwords in assignments, cloud access keys and long hexadecimal strings have a
recognisable form.  Other secrets are only recognisable as random, so every long
unbroken string also goes through a battery of randomness tests:

* chi-squared: are the characters spread evenly over the alphabet of the string's
  encoding (hexadecimal, base32, letters, letters with digits, base64)?
* runs: does the string change between letters, capitals and digits more often
  than words, names and numbers put together do?
* serial correlation: neighbouring characters of a random string are unrelated;
  counting sequences and alphabets are not.

The first two give the chance that an ordinary string looks at least as random,
joined by Fisher's method.  Long strings prove more than short ones, so the false
discovery control over all strings of a document (Benjamini-Hochberg) weighs each
by its length.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm import spans
from urbanlake.llm.tables import corpus_table

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
KINDS = ("assign", "access", "hex", "random")

NOT_HEX = np.ones(256, bool)
NOT_HEX[list(b"0123456789abcdef")] = False
NOT_TOKEN = np.ones(256, bool)
NOT_TOKEN[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-")] = False

#: Encodings from the narrowest: name, characters, and the chance that two letters
#: of ordinary strings in it are the same.
ENCODINGS = (
    ("hex", "0123456789abcdef", 0.12), ("HEX", "0123456789ABCDEF", 0.12),
    ("lower", "abcdefghijklmnopqrstuvwxyz", 0.0655), ("upper", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.0655),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.0655),
    ("lower_digits", "abcdefghijklmnopqrstuvwxyz0123456789", 0.0655),
    ("upper_digits", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 0.0655),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", 0.05),
)
ORDINARY_CHANGES = 0.15
MIN_RANDOM_LENGTH = 16

FOUND_DDL = "n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"
FOUND = pa.struct([("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
                   ("n_random", pa.int64()), ("base_sha256", pa.string()), ("spans", pa.string())])


def _below(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


def ordinary_chance(token: str) -> float:
    """The chance that an ordinary string looks at least as random as ``token``."""
    body = token.rstrip("=")
    if body[:1].isupper() and body[1:].islower():
        body = body.lower()
    if not any(c.isalpha() for c in body):
        return 1.0
    _, alphabet, same = next(e for e in ENCODINGS if set(body) <= set(e[1]) or e[0] == "base64")
    n, k = len(body), len(alphabet)
    ranks = np.array([alphabet.find(c) for c in body])
    counts = np.bincount(ranks + 1, minlength=k + 1)[1:]
    chi = k / n * float((counts.astype(float) ** 2).sum()) - n
    shift = (n - 1) * max(k * same - 1, 0.0)
    spread = _below((chi - (k - 1 + shift)) / math.sqrt(2 * (k - 1 + 2 * shift)))

    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" for c in body if c.isalnum()]
    changes = sum(a != b and (a, b) != ("u", "l") for a, b in zip(kinds, kinds[1:]))
    expected = ORDINARY_CHANGES * max(len(kinds) - 1, 1)
    runs = _below((expected + 0.5 - changes) / math.sqrt(expected * (1 - ORDINARY_CHANGES)))

    centred = ranks - ranks.mean()
    power = float((centred ** 2).sum())
    if power == 0 or abs(float((centred[1:] * centred[:-1]).sum()) / power) * math.sqrt(n) > 3.3:
        return 1.0
    joined = -math.log(max(spread, 1e-300)) - math.log(max(runs, 1e-300))
    return math.exp(-joined) * (1 + joined)


def discoveries(tokens: list[str], rate: float) -> list[bool]:
    """Which strings are random, with a share of at most ``rate`` of them false.
    Benjamini-Hochberg over all strings, each weighted by its length."""
    if not tokens:
        return []
    weights = np.array([len(t) for t in tokens], float)
    chance = np.array([ordinary_chance(t) for t in tokens]) * weights.mean() / weights
    order = np.argsort(chance)
    passed = np.flatnonzero(chance[order] <= rate * np.arange(1, len(tokens) + 1) / len(tokens))
    chosen = np.zeros(len(tokens), bool)
    if len(passed):
        chosen[order[:passed[-1] + 1]] = True
    return chosen.tolist()


def _scan(data: bytes, hexes: list[tuple[int, int]], tokens: list[tuple[int, int]], rate: float) -> tuple:
    found = [("hex", a, b) for a, b in hexes]
    lowered = data.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(data) if m.end(2) - m.start(2) >= 6]
    if b"AKIA" in data:
        found += [("access", *m.span()) for m in ACCESS.finditer(data) if m.end() - m.start() >= 20]
    randoms = discoveries([data[a:b].decode() for a, b in tokens], rate)
    extra = [("random", a, b) for (a, b), hit in zip(tokens, randoms)
             if hit and not any(a < f[2] and f[1] < b for f in found)]
    counts = [sum(f[0] == kind for f in found) for kind in KINDS[:3]]
    if not found and not extra:
        return (*counts, 0, hashlib.sha256(b"").hexdigest(), "")
    ascii_only = data.isascii()

    def written(hits: list[tuple[str, int, int]]) -> str:
        at = (lambda p: p) if ascii_only else (lambda p: len(data[:p].decode()))
        return ",".join(f"{k}:{at(a)}:{at(b)}" for k, a, b in sorted(hits, key=lambda h: (h[1], KINDS.index(h[0]))))

    return (*counts, len(extra), hashlib.sha256(written(found).encode()).hexdigest(), written(found + extra))


def find_secrets(text: Column, false_rate: float = 0.01) -> Column:
    """A struct of counts per kind and all spans of a text, as ``kind:start:end`` in
    code points with the end exclusive, ordered by start.  A null text has none."""
    def scan(column: pa.Array) -> pa.Array:
        rows = []
        for _, _, texts in spans.chunks(column):
            per_text = []
            for separators, least in ((NOT_HEX, 24), (NOT_TOKEN, MIN_RANDOM_LENGTH)):
                runs = spans.split(texts, separators)
                long = np.flatnonzero(runs.ends - runs.starts >= least)
                per_text.append((runs.starts[long], runs.ends[long], np.searchsorted(long, runs.bounds)))
            for i in range(len(texts)):
                lo, hi = texts.offsets[i:i + 2]
                own = [[(int(a - lo), int(b - lo)) for a, b in zip(s[n[i]:n[i + 1]], e[n[i]:n[i + 1]])]
                       for s, e, n in per_text]
                rows.append(_scan(texts.data[lo:hi].tobytes(), *own, false_rate))
        return pa.StructArray.from_arrays(
            [pa.array([r[k] for r in rows], f.type) for k, f in enumerate(FOUND)], fields=list(FOUND))

    return F.arrow_udf(scan, FOUND_DDL)(text)


def scan_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   false_rate: float = 0.01) -> DataFrame:
    """One row per document with the secrets found in it; other columns are ignored."""
    return docs.select(F.col(id_col), find_secrets(F.col(text_col), false_rate).alias("found")).select(id_col, "found.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_documents(corpus_table(spark, data_dir, "documents"))
