"""Periodic runs against a search that tries every period, on invented words."""

import random

import pytest

from urbanlake.llm import repeat_runs


def every_run(words, least_words=24, repeats=3):
    """All runs, from the equal words at each distance."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least_words, repeats * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def invented(rng):
    """Words from a small or larger stock, with repeated phrases, some of them cut off."""
    stock, words = rng.choice([1, 2, 2, 3, 5, 60]), []
    for _ in range(rng.randrange(6)):
        phrase = [f"w{rng.randrange(stock)}" for _ in range(rng.randrange(1, 30))]
        phrase *= rng.randrange(1, 9)
        words += phrase[:rng.randrange(1, len(phrase) + 1)]
    return words * rng.randrange(1, 4)


@pytest.mark.parametrize("limits", [{}, {"least_words": 7, "repeats": 4}])
def test_runs_match_a_search_of_all_periods(spark, limits):
    rng = random.Random(5)
    texts = [invented(rng) for _ in range(400)]
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(t), "x") for i, t in enumerate(texts)]
    found = repeat_runs.document_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"), **limits)
    for row in found.collect():
        words = texts[row.doc_id]
        runs = every_run(words, **limits)
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        spare = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.text == " ".join(w for k, w in enumerate(words) if k not in spare)


def test_the_strongest_run_and_odd_rows(spark):
    texts = [None, "", " \n", "once only", "ha " * 30 + "x " + "a b " * 40, "é " * 25, "y " + "a b c " * 9 + "z " + "d e " * 13 + "d"]
    rows = [*enumerate(texts), (None, "no id"), (3, "once more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeat_runs.document_runs(docs).withColumn("best", repeat_runs.strongest("runs"))
    best = {r.doc_id: r.best and tuple(r.best) for r in found.collect()}
    assert found.count() == len(rows)
    assert best == {None: None, 0: None, 1: None, 2: None, 3: None, 4: (31, 80, 2), 5: (0, 25, 1), 6: (29, 27, 2)}
    assert {r.text for r in found.where("doc_id in (0, 1, 5)").collect()} == {"", "é"}
    assert repeat_runs.document_runs(docs.limit(0)).count() == 0
