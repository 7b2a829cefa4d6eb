"""Removed passages against a plain search for every string."""

import numpy as np
import pytest

from farebox.llm.repeats import common_windows, without_repeats
from tests.llm.helpers import frame, odd_texts, prose


def expected(texts, length):
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        windows = [data[k : k + length] for k in range(len(data) - length + 1)]
        gone = [False] * len(data)
        for k, w in enumerate(windows):
            if w in seen:
                gone[k : k + length] = [True] * length
        seen.update(windows)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("length", [20, 50])
def test_removed_bytes_equal_a_plain_search(spark, length):
    texts = odd_texts()
    passage = prose(9, 30)
    for i in range(200, 230):
        texts[i] = prose(i, 15) + passage[i % 7 :] + prose(i + 1, 5)
    docs = frame(spark, texts)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in without_repeats(docs, length).collect()}
    assert got == expected(texts, length)


def test_empty_table(spark):
    assert without_repeats(frame(spark, {1: "a"}).where("false")).count() == 0


def test_equal_numbers_mean_equal_windows():
    text = np.append(np.random.default_rng(3).choice([97, 98, 99], 4000), 255).astype(np.uint8)
    numbers, seen = common_windows(text, 11), {}
    for k in range(len(text) - 11):
        assert seen.setdefault(text[k : k + 11].tobytes(), numbers[k]) == numbers[k]
    assert len(set(seen.values())) == len(seen)
