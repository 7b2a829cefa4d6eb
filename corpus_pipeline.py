"""From raw documents to training batches.

Five stages, each over all that the one before kept: toxic documents go, one
document of each near-duplicate group stays, passages that an earlier document
holds are cut out, documents with benchmark items go, and the rest is packed
into batches. Every stage takes (spark, docs, sf_dir) and returns a table. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import contamination, near_dup, packing, repeats, toxicity
from farebox.llm.blocks import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below their language's threshold; the model learns from ``labels``."""
    return toxicity.without_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group (five-word shingles, similarity 0.8); repeated rows count once."""
    return near_dup.without_near_duplicates(docs, words=5, percent=80).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 50 bytes or more that an earlier one holds; a null text becomes empty."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    text = F.decode("kept", "UTF-8")
    cut = repeats.without_repeats(docs, length=50, others=others, whole_characters=True).withColumn("text", text)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``, edited ones included; each row is judged by its own text."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The batch and slot of each document for a byte-level model."""
    return packing.pack(docs, F.coalesce(F.octet_length("text"), F.lit(0)) + 1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages over the table ``documents``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
