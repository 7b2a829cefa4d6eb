"""The stages of the corpus pipeline on a small folder of made-up tables."""

import corpus_pipeline
from tests.llm.helpers import frame, odd_texts, prose


def test_each_stage_takes_effect(spark, tmp_path):
    item, passage = prose(901, 40), prose(902, 30)
    texts = odd_texts() | {i: prose(i, 90) + (" snarkbar" if i % 4 == 0 else "") for i in range(1000, 1600)}  # snarkbar stands for an insult
    texts |= {2001: prose(2001, 50) + item, 2003: prose(2003, 20) + passage, 2005: prose(2005, 20) + passage + "é"}
    root = str(tmp_path)
    frame(spark, texts).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(1000, 1600)], "doc_id long, toxic int, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs, seen = spark.read.parquet(f"{root}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = corpus_pipeline.staged(stage(spark, docs, root), "stage")
        seen[name] = {r["doc_id"]: r for r in docs.collect()}
    assert all(i not in seen["toxicity"] for i in range(1000, 1600, 4)) and len(seen["toxicity"]) >= len(texts) - 155
    assert {6, 7} & set(seen["near duplicates"]) == {6}
    cut = seen["repeated passages"]
    assert set(cut) == set(seen["near duplicates"]) and passage in cut[2003]["text"] and cut[2005]["text"].endswith("é")
    assert len(cut[2005]["text"]) == cut[2005]["n_chars"] < len(texts[2005]) - len(passage) + 3
    assert set(cut) - set(seen["benchmark decontamination"]) == {2001}
    assert set(seen["packing"]) == set(seen["benchmark decontamination"])
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, frame(spark, texts).where("false"), root).collect()
