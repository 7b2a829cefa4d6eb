"""The text operators over a folder of tables: each function takes (spark, root) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bpe_counts, collocations, contamination, hilbert, main_text, near_dup, packing, repeats, token_files, top_products, toxicity, url_rules
from farebox.workspace import fresh_dir

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, over 4-word shingles at a similarity of 0.8."""
    return near_dup.near_duplicates(_table(spark, root, "documents"), words=4, percent=80)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it earlier documents hold in strings of 50 bytes, and a digest of what is left."""
    cut = repeats.without_repeats(_table(spark, root, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or as an alias of a blocked one."""
    return url_rules.judge_urls(_table(spark, root, "pages"), URL_RULES)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents hold, up to one edit in twenty bytes."""
    return contamination.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def padded_batches(spark: SparkSession, root: str) -> DataFrame:
    """The training batch of every document for a byte-level model: one token per byte and one for the end."""
    return packing.pack(_table(spark, root, "documents"), F.coalesce(F.octet_length("text"), F.lit(0)) + 1)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen the labels of the held-out fifth."""
    docs, held_out = _table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(docs, toxicity.train(docs, _table(spark, root, "labels").where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "threshold", "rejected")


def metadata_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of even row counts along a curve through language, source and length."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, root, "documents").select("doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = hilbert.curve_shards(docs, ["lang", "source", "n_chars"], shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document."""
    return bpe_counts.count_tokens(_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def nearest_by_product(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    return top_products.top_products(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as token id files and returns, from those, where each document's ids are and their checksum."""
    path = fresh_dir(spark, "token-files")
    token_files.write_tokens(_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, of those that occur at least thirty times."""
    return collocations.collocations(_table(spark, root, "documents"), least=30, percent=80, top=2000)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_texts(_table(spark, root, "pages"))
