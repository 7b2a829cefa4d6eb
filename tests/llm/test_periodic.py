"""Periodic runs against a search that tries every stretch and period."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm import periodic
from tests.llm.helpers import frame, odd_texts, prose


def plain_runs(words):
    """Every (start, length, period), found by following each period from each start."""
    best = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(periodic.LEAST_WORDS, 2 * q):
                best.setdefault((start, end - start), q)
            start = end - q + 1
    return sorted((s, n, q) for (s, n), q in best.items())


def plain_collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return b" ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40).flatmap(lambda w: st.integers(1, 5).map(lambda k: w * k)), max_size=6))
def test_runs_equal_a_plain_search(texts):
    words = np.array([w for t in texts for w in t], np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    starts = np.cumsum([0] + [len(t) for t in texts])
    got = [tuple(r) for r in periodic.find_runs(words, periodic.frequent_segments(words, owner)).tolist()]
    assert got == [(s + b, n, q) for t, b in zip(texts, starts) for s, n, q in plain_runs(t)]


def test_words_that_stand_alone_split_again_and_again():
    words = np.array([2, 1, 3, 2, 3] + [7, 8] * 6 + [9])
    assert periodic.frequent_segments(words, np.zeros(len(words), int)) == [(5, 17)]


@pytest.mark.parametrize("hits", [periodic.HITS_AT_ONCE, 1])
def test_whole_texts_of_a_table(spark, hits, monkeypatch):
    monkeypatch.setattr(periodic, "HITS_AT_ONCE", hits)
    texts = odd_texts() | {70: "a " * 500, 71: prose(5, 30) + " " + "x y z " * 9 + prose(6, 20), 72: (prose(7, 50) + " ") * 3 + "end", 73: "b c\t" * 12}
    if hits == 1:
        words = np.array([1, 2, 3] * 30)
        assert periodic.find_runs(words, [(0, 90)]).tolist() == [[0, 90, 3]]
        return
    docs = frame(spark, texts).withColumnRenamed("source", "runs")
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], bytes(r["collapsed"])) for r in periodic.collapse_runs(docs).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        words = (text or "").encode().split()
        if len(words) < 2000:
            runs = plain_runs(words)
            assert got[i] == (runs, plain_collapse(words, runs)), i


def test_empty_table(spark):
    assert periodic.collapse_runs(frame(spark, {1: "a"}).where("false")).count() == 0
