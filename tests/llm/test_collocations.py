"""Collocations against counts of every phrase; all texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import pytest

from farebox.llm import collocations as c
from tests.llm.helpers import frame, odd_texts, prose

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plain(rows, least, percent, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        most = Counter()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    most[p[i : i + k]] = max(most[p[i : i + k]], a)
        found = []
        for p, a in phrases.items():
            if 100 * most[p] < percent * a:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("sample", [0.3, 1e-9])
def test_every_frequent_phrase_is_scored(spark, monkeypatch, sample):
    """A sample that proposes nothing only costs more passes."""
    passes = []
    count, mine = c._frequent_keys, c.frequent_phrases
    monkeypatch.setattr(c, "_frequent_keys", lambda *a, **k: passes.append(1) or count(*a, **k))
    monkeypatch.setattr(c, "frequent_phrases", lambda docs, least: mine(docs, least, sample))
    texts = odd_texts() | {i: prose(i % 9, 60) + ".  New\tYork City, new york? " + prose(i, 9) + " NEW YORK city hall" for i in range(100, 160)}
    docs = frame(spark, texts).withColumnRenamed("source", "rank")
    got = sorted(tuple(r) for r in c.collocations(docs, least=6, top=40).collect())
    assert got == plain([(r["lang"], r["text"]) for r in docs.collect()], 6, 80, 40)
    assert {"en", "und"} == {r[0] for r in got}
    assert len(passes) == 5 if sample < 0.1 else len(passes) <= 5


def test_empty_table(spark):
    assert c.collocations(frame(spark, {1: "a"}).where("false")).count() == 0
