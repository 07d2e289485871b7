"""Near copies by fingerprint and hard negatives, on invented rows, against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from urbanlake.llm import groups, hard_negatives, simhash_join


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, distance=3):
    """The least place that each fingerprint is connected to."""
    root = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


def test_near_copies_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "One", "one", "two words", "Äpfel und Birnen", "a " * 400]
    for _ in range(30):
        words = [f"W{rng.randrange(400)}" for _ in range(rng.randrange(1, 300))]
        texts.append(" ".join(words))
        words[rng.randrange(len(words))] = "changed"
        texts += ["\n".join(words)] * 2
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = [fingerprint(t) for t in texts]
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash_join.near_copies(docs).collect()}
    assert found == dict(enumerate(zip(prints, groups_of(prints))))
    assert simhash_join.near_copies(docs.limit(0)).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "x"), (5, "a b c d"), (5, "y"), (3, "y")], "doc_id long, text string")
    found = sorted(((r.doc_id or 0), r.component_id or 0) for r in simhash_join.near_copies(docs).collect())
    assert found == [(0, 0), (0, 5), (3, 3), (5, 3), (5, 5)]


def test_rows_of_a_bucket_are_read_once(spark):
    rows = spark.range(20).withColumn("bucket", F.col("id") % 7)
    cells = groups.in_cells(rows, "bucket", "id", 100)
    assert cells._jdf.queryExecution().executedPlan().toString().count("Range (") == 1
    assert cells.count() == 20


def test_no_join_gathers_rows_in_the_driver(spark):
    docs = spark.createDataFrame([(i, f"a b c {i % 3}") for i in range(9)], "doc_id long, text string")
    found = simhash_join.near_copies(docs)
    assert found.count() == 9
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("limit", [1, 8, 5000])
def test_no_link_is_lost_however_often_variants_are_split(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash_join, "BUCKET_ROWS", limit)
    rng = random.Random(8)
    prints = {rng.getrandbits(64) for _ in range(10)}
    for p in list(prints):
        for _ in range(12):
            for bit in rng.sample(range(64), rng.randrange(1, 4)):
                p ^= 1 << bit
            prints.add(p)
    prints = sorted(int(p) for p in prints)
    rows = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "print long")
    links = simhash_join.near_prints(simhash_join.shared_variants(rows)).collect()
    root = list(range(len(prints)))
    place = {p: i for i, p in enumerate(prints)}
    for a, b in links:
        a, b = a % 2**64, b % 2**64
        assert (a ^ b).bit_count() <= 12
        low, high = sorted((root[place[a]], root[place[b]]))
        root = [low if r == high else r for r in root]
    assert root == groups_of(prints)


def mined(rows, positives=5, negatives=10):
    """Every anchor against every row."""
    rows = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[1])]
    found = set()
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, v, other in rows)
        near = [(i, -s) for s, i, other in scored if other == label and i != anchor][:positives]
        for i, score in near:
            hard = [(j, -s) for s, j, other in scored if other != label and 30 * score <= -100 * s <= 90 * score]
            found |= {(anchor, i, k + 1, j, score, s) for k, (j, s) in enumerate(hard[:negatives])}
    return found


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    monkeypatch.setattr(hard_negatives, "FIRST_ROWS", 16)
    rng = np.random.default_rng(1)
    centres = rng.integers(-40, 40, (6, 4))
    rows = [(i, [float(x) for x in (centres[i % 6] + rng.integers(-9, 9, 4)) * (1 + i % 3)], int(rng.integers(0, 3))) for i in range(300)]
    rows += [(300 + i, [30.0, 30.0, -5.0, 0.0], i % 2) for i in range(40)]  # one vector many times
    rows += [(400, None, 1), (410, [1.0, None, 2.0, 3.0], 1), (420, [1.0, float("nan"), 2.0, 3.0], 1), (430, [1.0, 2.0, 3.0, 4.0], None),
             (440, [0.0] * 4, 1), (450, [9.0, 9.0], 2)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, rank string")
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == mined([(i, v and v + [0.0] * (4 - len(v)), n) for i, v, n in rows])
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_focus_coordinates_skip_rows_but_no_result():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 3)) * rng.uniform(0.5, 1.0, (2000, 1))
    bucket = hard_negatives.Bucket(np.arange(2000), np.zeros(2000), vectors)
    skipped = 0
    for anchor in rng.normal(size=(40, 3)):
        scores = vectors @ anchor
        least = np.sort(scores)[-10]
        kept = bucket.candidates(anchor, least)
        assert set(np.flatnonzero(scores >= least)) <= set(kept)
        skipped += 2000 - len(kept)
    assert skipped > 0.5 * 40 * 2000
