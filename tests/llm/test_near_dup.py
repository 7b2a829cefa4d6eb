"""Near-duplicate groups against all pairs of exact word shingle sets."""

import re

import pyarrow as pa
import pytest

from farebox.llm import near_dup
from farebox.llm.components import connected_components
from farebox.llm.near_dup import near_duplicates, without_near_duplicates
from tests.llm.helpers import DOCS, frame, odd_texts, prose


def exact_groups(texts, words, percent):
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    parent = {i: i for i in texts}
    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in texts}


@pytest.mark.parametrize("words", [1, 4, 5])
def test_groups_equal_all_pairs(spark, words):
    texts = odd_texts()
    chain = prose(7, 200).split()
    for i in range(100, 130):  # each text is near the next, the ends are not near each other
        chain[(i - 100) * 6] = f"new{i}"
        texts[i] = " ".join(chain)
    got = near_duplicates(frame(spark, texts), words, 80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == exact_groups(texts, words, 80)
    assert len(got) == len(texts)


def test_empty_table_and_extra_columns(spark):
    docs = frame(spark, {1: "a b c d e f", 2: "a b c d e f"}).selectExpr("*", "1 AS component_id", "'x' AS key")
    assert near_duplicates(docs.where("false")).count() == 0
    assert {(r[0], r[2]) for r in near_duplicates(docs).collect()} == {(1, 1), (2, 1)}


def test_repeated_rows_and_null_ids(spark):
    a, b, c, d = (prose(i, 60) for i in range(4))
    rows = [(1, a), (1, a), (2, b), (2, c), (3, c + " end"), (4, None), (4, None), (None, a), (None, d), (None, d), (None, d + " end"), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", f"src{k}", 1) for k, (i, t) in enumerate(rows)], DOCS).repartition(3)
    left = [(r["doc_id"], r["text"]) for r in without_near_duplicates(docs).collect()]
    assert len(left) == len(set(left)) == 6
    assert {(1, a), (2, b), (4, None), (None, None)} < set(left)
    assert len({(2, c), (3, c + " end")} & set(left)) == 1 and len({(None, d), (None, d + " end")} & set(left)) == 1
    twice = near_duplicates(docs.where("doc_id IN (1, 4) OR doc_id IS NULL")).collect()
    assert len(twice) == 10 and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in twice)


def test_a_stray_document_meets_a_large_group_once(spark, monkeypatch):
    """One document beside a group of linked ones: twice the group, about twice the documents sent to be compared."""

    def counted(share):
        def run(batches):
            for batch in batches:
                sizes = [len(m) for m in batch.column("members")]
                yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64()), pa.array(sizes, pa.int64())], names=["doc_id", "other"])

        return run

    monkeypatch.setattr(near_dup, "_near_pairs", counted)
    sent = []
    for n in (2560, 5120):
        members = spark.range(n + 1).selectExpr("id AS doc_id", "7L AS key")
        components = spark.range(n).selectExpr("id AS node", "0L AS component")
        coords = spark.range(n + 1).selectExpr("id AS doc_id", "binary('x') AS coords")
        sent.append(near_dup._open_pairs(members, components, coords, 0.8).agg({"doc_id": "sum"}).first()[0])
    assert n < sent[1] <= 2 * sent[0] < 2.1 * n


def test_components_of_chains_stars_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 180)] + [(200, 200), (None, 5), (301, 300), (301, 300)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 180)} | {300: 300, 301: 300}
