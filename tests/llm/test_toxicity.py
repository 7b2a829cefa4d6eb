"""The toxicity classifier on held-out texts of made-up words."""

import pandas as pd
from pyspark.sql import functions as F

from farebox.llm import toxicity
from tests.llm.helpers import frame, odd_texts, prose

RUDE = ["grumblefoo", "snarkbar", "vexquux"]  # invented words that stand for insults


def _texts(seeds):
    return {i: prose(i, 80) + (f" {RUDE[i % 3]}, " + prose(i + 1, 60) if i % 4 == 0 else "") for i in seeds}


def test_held_out_texts_are_told_apart(spark):
    train, held_out = _texts(range(1000, 1800)), _texts(range(5000, 5200))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in train], "doc_id long, toxic int")
    docs = frame(spark, train | held_out | odd_texts())
    model = toxicity.train(docs, labels)
    got = {r["doc_id"]: r for r in toxicity.score(docs, model).collect()}
    assert set(got) == set(train | held_out | odd_texts()) and all(0 <= r["score"] <= 1 for r in got.values())
    right = sum((got[i]["score"] >= 0.5) == (i % 4 == 0) for i in held_out)
    assert right >= 0.97 * len(held_out)
    assert sum(got[i]["rejected"] == (i % 4 == 0) for i in held_out) >= 0.97 * len(held_out)
    assert not any(got[i]["rejected"] for i in (1, 2, 3, 6, 15))


def test_no_labels_and_empty_tables(spark):
    docs = frame(spark, {1: "a b", 2: None})
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).count() == 2 and toxicity.score(docs.where("false"), model).count() == 0


def test_thresholds_make_the_fewest_errors():
    frame_ = pd.DataFrame({"s": [0.1, 0.2, 0.6, 0.9], "t": [False, False, True, True]})
    assert 0.2 < toxicity._threshold(frame_.s.to_numpy(), frame_.t.to_numpy()) <= 0.6


def test_long_texts_and_rare_languages_set_thresholds(spark):
    """In the made-up language "xx", whose labelled texts are all long, one of the words is harmless."""
    short, long = _texts(range(1000, 1800)), {i: prose(i, 6000) + " snarkbar" for i in range(3000, 3040)}
    assert all(len(t.encode()) > toxicity.MOST_BYTES for t in long.values())
    docs = frame(spark, short | long).withColumn("lang", F.when(F.col("doc_id") >= 3000, "xx").otherwise("en"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0 and i < 3000)) for i in short | long], "doc_id long, toxic int")
    got = {r["doc_id"]: r["rejected"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert not any(got[i] for i in long)
    assert sum(got[i] == (i % 4 == 0) for i in short) >= 0.97 * len(short)
