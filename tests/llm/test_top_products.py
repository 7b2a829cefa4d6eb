"""Top inner products against all products."""

import numpy as np
from pyspark.sql import functions as F

from farebox.llm import top_products as search


def test_results_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(search, "LEAF", 8)
    rng = np.random.default_rng(8)
    rows = {i: (rng.normal(size=6) * rng.uniform(0.1, 2)).tolist() for i in range(1, 400)}
    rows |= {i: rows[7] for i in range(400, 430)}  # ties
    odd = {500: None, 510: [], 520: [1.0, None, 1.0, 1.0, 1.0, 1.0], 530: [float("nan")] * 6, 540: [float("inf")] * 6, 550: [1.0, 2.0], 560: [3.0, -1.0]}
    table = spark.createDataFrame(list((rows | odd).items()), "vec_id long, embedding array<float>").withColumn("score", F.lit("x")).repartition(5)
    got = {}
    for r in search.top_products(table, F.col("vec_id") % 10 == 0, 10).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int) for i, v in rows.items()}
    want = {}
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want[q] = [(k, i, -s) for k, (s, i) in enumerate(best, 1)]
    want |= {550: [(1, 560, 1024 * 1024 * 1)], 560: [(1, 550, 1024 * 1024 * 1)]}
    assert {q: sorted(x) for q, x in got.items()} == want
    assert search.top_products(table.where("false"), F.lit(True)).count() == 0
