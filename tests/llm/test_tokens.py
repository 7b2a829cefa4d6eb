"""Token counts and token files against the tokenizer library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from farebox.llm.bpe_counts import count_tokens
from farebox.llm.token_files import Boundaries, read_tokens, write_tokens
from tests.llm.helpers import frame, odd_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Pieces that meet in every order: contractions, white space of all kinds, signs, scripts, a special string.
BITS = ["'", "'s", "'re", "'r", "'v", "'ll", "'l", "l", "e", "s", " ", "  ", "\n", "\t", "\xa0", "a", "B", "1", "²", "é", "ß", "!", "..", "<|endoftext|>", "中文", "\U0001f600", "\x1c", "the"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    mixed = {i: "".join(pick.choice(BITS) for _ in range(pick.randint(0, 14))) for i in range(1000, 3000)}
    return odd_texts() | mixed | {4000: "a'll" * 3000, 4001: " " * 5000, 4002: "<|endoftext|>"}


@pytest.fixture(scope="module")
def ids(texts):
    tool = Tokenizer.from_file(PATH)
    return {i: tool.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_counts_equal_the_library(spark, texts, ids):
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in count_tokens(frame(spark, texts), PATH).collect()}
    assert got == {i: (len((texts[i] or "").encode()), len(x), len(x) > 1024) for i, x in ids.items()}


def test_files_give_back_all_ids_in_order(spark, texts, ids, tmp_path):
    write_tokens(frame(spark, texts), PATH, str(tmp_path / "tokens"))
    rows = sorted(read_tokens(spark, str(tmp_path / "tokens")).collect())
    start = 0
    assert [r["doc_id"] for r in rows] == sorted(ids)
    for r in rows:
        want = np.array([*ids[r["doc_id"]], 0], "<u4")
        assert (r["start"], r["n_tokens"], zlib.crc32(r["ids"])) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


def test_empty_tables(spark, tmp_path):
    docs = frame(spark, {1: "a"}).where("false")
    assert count_tokens(docs, PATH).count() == 0
    write_tokens(docs, PATH, str(tmp_path / "tokens"))
    assert read_tokens(spark, str(tmp_path / "tokens")).count() == 0


def test_boundaries_return_every_value():
    rng = np.random.default_rng(2)
    for n, top in ((1, 1), (5, 3), (700, 100), (3000, 10**7)):
        values = np.sort(rng.integers(0, top + 1, n))
        code = Boundaries.encode(values)
        assert (code.values() == values).all() and [code[k] for k in range(n)] == values.tolist()
        assert len(code.low) + len(code.high) <= n * (2 + max(0, np.log2(max(1, top / n)) + 1)) / 8 + 2
