"""Operators that compare documents or learn from all of them, on invented texts."""

import math
import random
import tracemalloc
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from urbanlake.llm import decontamination, groups, hidden_markov, jaccard_join
from urbanlake.llm.token_rollups import TokenTotals


def sentence(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Unrelated texts, exact copies, groups of edited copies and odd rows."""
    rng = random.Random(9)
    texts = [" ".join(sentence(rng, rng.randrange(5, 120))) for _ in range(60)]
    texts += texts[:5] * 3
    for size in (12, 40):
        original = sentence(rng, 150)
        for _ in range(size):
            copy = original[:]
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(150)] = f"w{rng.randrange(3000)}"
            texts.append(" ".join(copy))
    return [*texts, None, "", " \n ", "one", "one", "two words", "...", None]


def shingle_set(text, n=5):
    words = (text or "").replace(".", " ").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def test_similar_documents_match_brute_force(spark, corpus, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", 8)
    monkeypatch.setattr(jaccard_join, "COMPARED_SETS", 6)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(corpus)], "doc_id long, text string, class_id int")
    sets, links, root = [shingle_set(t) for t in corpus], [0] * len(corpus), list(range(len(corpus)))
    for a, b in combinations(range(len(corpus)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {i: (root[i], links[i]) for i in range(len(corpus))}
    assert {r.doc_id for r in jaccard_join.keep_one_of_each(docs).collect()} == set(root)
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_pairs_at_the_threshold_are_missed_once_in_a_thousand():
    together = 1.0
    for _ in range(jaccard_join.MAX_SPLITS):
        together = 1 - math.exp(-together)
    runs = jaccard_join.runs_needed(jaccard_join.SIMILARITY, jaccard_join.TARGET_RECALL)
    assert (1 - jaccard_join.SIMILARITY * together) ** runs <= 0.001


def changed_lines():
    """Unrelated lines and copies with words changed, removed or repeated."""
    rng = np.random.default_rng(12)
    lines = [rng.integers(0, 5000, rng.integers(1, 60)).astype(np.uint64) for _ in range(300)]
    for line in lines[:100]:
        copy = line.copy()
        copy[rng.integers(0, len(copy), rng.integers(0, len(copy) // 4 + 1))] = 7
        lines += [copy, np.delete(line, np.s_[3:3 + len(line) // 6]), np.insert(line, 0, line[:len(line) // 5])]
    return lines


def test_components_join_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.key: r.root for r in groups.components(spark.createDataFrame(links, "a long, b long"), "test").collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 130)}}


def test_contained_items_match_brute_force(spark):
    rng = random.Random(2)
    items = [" ".join(sentence(rng, n)) for n in (5, 8, 20, 45, 90)] + ["too short", None]
    docs = [" ".join(sentence(rng, 400)) for _ in range(10)] + [None, "", "few words"]
    for k, item in enumerate(items[:5]):
        cut = item.split()
        docs += [f"{docs[k]} {item.upper()}. {docs[k + 1]}", " ".join(cut[:len(cut) // 2]), " ".join(cut[: math.ceil(len(cut) * 0.95)])]
    left = spark.createDataFrame([(i, t) for i, t in enumerate(docs)], "doc_id long, text string")
    right = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    want = set()
    for (i, t), (j, item) in product(enumerate(docs), enumerate(items)):
        own = shingle_set(item) if item and len(item.split()) >= 5 else set()
        if own and len(own & shingle_set(t)) >= 0.8 * len(own):
            want.add((i, j))
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(left, right).collect()} == want
    clean = {r.doc_id for r in decontamination.drop_contaminated(left, right).collect()}
    assert clean == set(range(len(docs))) - {i for i, _ in want}


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(1)
    start, steps, emits = rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet(np.ones(5), 2).T
    model = hidden_markov.Model(start, steps, emits)
    texts = [rng.integers(0, 5, n).astype(np.uint16) for n in (1, 6, 3)]
    found = hidden_markov.log_likelihood(model, pa.array([t.tobytes() for t in texts], pa.binary()))
    for got, text in zip(found, texts):
        total = 0.0
        for path in product(range(2), repeat=len(text)):
            chance = start[path[0]] * emits[text[0], path[0]]
            for a, b, symbol in zip(path, path[1:], text[1:]):
                chance *= steps[a, b] * emits[symbol, b]
            total += chance
        assert got == pytest.approx(math.log10(total))


def test_scoring_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{int(rng.paretovariate(1))}" for _ in range(60))) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, None), (301, "")], "doc_id long, text string")
    found = hidden_markov.scored(docs, F.col("doc_id") % 5 == 0, states=3, frequent_words=40).collect()
    held = [r for r in found if r.held_out and r.doc_id < 300]
    assert len(found) == 302 and {r.n_tokens for r in found if r.doc_id >= 300} == {1}
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_unseen_words_score_by_their_endings_in_a_small_corpus(spark):
    rng = random.Random(12)
    rows = [(i, " ".join(w for k in range(20) for w in (f"c{rng.randrange(9)}", f"x{i}q{k}{rng.choice(['ab', 'cd'])}"))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = [r for r in hidden_markov.scored(docs, F.col("doc_id") % 5 == 0, states=3).collect() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_token_totals_are_additive_and_commit_once(spark, tmp_path):
    def rows(*values):
        return spark.createDataFrame(values, "source string, lang string, tokenizer string, n_tokens long")

    totals = TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.totals().count() == 0
    first = rows(("a", "en", "v1", 10), ("a", "en", "v1", 5), ("b", None, "v1", None))
    assert totals.commit("day-1", inserted=[first])
    assert not totals.commit("day-1", inserted=[first])
    assert totals.commit("day-2", inserted=[rows(("a", "en", "v2", 7))], deleted=[rows(("a", "en", "v1", 5), ("b", None, "v1", None))])
    assert sorted(map(tuple, totals.totals().collect())) == [("a", "en", "v1", 1, 10), ("a", "en", "v2", 1, 7)]
