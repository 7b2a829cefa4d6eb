"""Packing and curve shards: gapless places, least padding, even shards, neighbouring cells."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from farebox.llm import places
from farebox.llm.hilbert import curve_shards, hilbert_index
from farebox.llm.packing import best_boundaries, pack
from tests.llm.helpers import frame, odd_texts


def test_boundaries_waste_least_of_all_choices():
    rng = np.random.default_rng(5)
    for _ in range(20):
        lengths, counts = np.sort(rng.choice(60, 7, replace=False)), rng.integers(1, 9, 7)
        waste = lambda tops: sum(c * (min(t for t in tops if t >= n) - n) for n, c in zip(lengths, counts))
        best = min(waste([*rest, lengths[-1]]) for k in range(3) for rest in itertools.combinations(lengths[:-1], k))
        tops = best_boundaries(lengths, counts, 3)
        assert len(tops) <= 3 and waste(tops) == best


def test_batches_fit_their_budget_and_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(places, "ROWS_PER_CHUNK", 5)
    texts = odd_texts()
    got = pack(frame(spark, texts), F.octet_length("text"), buckets=4, batch_tokens=1000).toPandas()
    assert sorted(got.doc_id) == sorted(texts)
    assert {i: n for i, n in zip(got.doc_id, got.length)} == {i: len((t or "").encode()) for i, t in texts.items()}
    assert (got.length <= got.padded_length).all() and got.bucket.nunique() == 4
    for (_, top), batches in got.groupby(["bucket", "padded_length"]):
        sizes = batches.groupby("batch").slot.agg(["size", "min", "max"])
        assert (sizes["size"] == sizes["max"] + 1).all() and (sizes["min"] == 0).all()
        assert list(sizes.index) == list(range(len(sizes)))
        assert (sizes["size"][:-1] == max(1, 1000 // max(1, top))).all()


def test_curve_visits_neighbouring_cells():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    index = hilbert_index(list(cells.T), 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_slots_gapless(spark, monkeypatch):
    monkeypatch.setattr(places, "ROWS_PER_CHUNK", 5)
    docs = frame(spark, odd_texts())
    got = curve_shards(docs, ["lang", "source", "n_chars"], 8).toPandas()
    sizes = got.groupby("shard").slot.agg(["size", "min", "max"])
    assert len(got) == docs.count() and list(sizes.index) == list(range(8))
    assert sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["size"] - 1).all()


def test_long_strings_are_told_apart_by_their_ends(spark):
    rows = [(i, f"common_crawl_{2000 + i % 8}", "x") for i in range(160)] + [(200, None, "x")]
    got = curve_shards(spark.createDataFrame(rows, "doc_id long, source string, slot string"), ["source"], 8).toPandas()
    assert list(got.columns) == ["doc_id", "source", "shard", "slot"] and got.slot.max() == 20
    assert (got.dropna().groupby("source").shard.nunique() <= 2).all() and got.shard.nunique() == 8


def test_empty_tables(spark):
    docs = frame(spark, {1: "a"}).where("false")
    assert pack(docs, F.octet_length("text")).count() == 0
    assert curve_shards(docs, ["lang"]).count() == 0
