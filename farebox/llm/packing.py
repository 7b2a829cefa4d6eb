"""Batches of similar length: optimal length buckets and a token budget per batch.

A batch pads its sequences to one length. The bucket boundaries that waste the
least padding over the whole corpus come from dynamic programming over the
histogram of lengths. It keeps eight significant bits of each length, so its
size is bounded for any corpus, and lengths below 256 are exact. Within a
bucket, each batch takes as many sequences as its token budget allows.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.blocks import staged
from farebox.llm.places import with_places

SIGNIFICANT_BITS = 8


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper lengths of at most ``buckets`` buckets with the least padding; ``lengths`` ascend."""
    n = len(lengths)
    rows = np.concatenate(([0], np.cumsum(counts))).astype(float)
    least, choices = np.full(n + 1, np.inf), []
    least[0] = 0
    for _ in range(min(buckets, n)):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        new[0] = 0
        for j in range(1, n + 1):
            # Padded size if the last bucket takes lengths i to j - 1; the unpadded size is the same for all.
            cost = least[:j] + (rows[j] - rows[:j]) * lengths[j - 1]
            choice[j] = int(np.argmin(cost))
            new[j] = cost[choice[j]]
        least = new
        choices.append(choice)
    out, j = [], n
    for choice in reversed(choices):
        if j:
            out.append(int(lengths[j - 1]))
            j = choice[j]
    return out[::-1]


def _rounded(length: Column) -> Column:
    """``length`` rounded up to a number with eight significant bits."""
    step = F.expr(f"shiftleft(1L, greatest(0, length(bin(_length)) - {SIGNIFICANT_BITS}))")
    return F.ceil(length / step) * step


def pack(docs: DataFrame, length: Column, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """The batch of each document: doc_id, length, bucket, padded_length, batch, slot.

    ``length`` is a sequence's number of tokens (null counts as 0). Batches are
    numbered from 0 within each bucket and hold ``batch_tokens`` padded tokens
    at most; a longer sequence is a batch of its own. One row per row of
    ``docs``; ties in length fall in a fixed, hashed order of doc_id.
    """
    sized = staged(docs.select("doc_id", F.coalesce(length, F.lit(0)).cast("long").alias("_length")), "lengths")
    histogram = sized.groupBy(_rounded(F.col("_length")).cast("long").alias("top")).agg(F.count(F.lit(1)).alias("n")).orderBy("top").collect()
    if not histogram:
        return sized.selectExpr("doc_id", "_length AS length", "0 AS bucket", "0L AS padded_length", "0L AS batch", "0 AS slot")
    lengths, counts = np.array([r["top"] for r in histogram]), np.array([r["n"] for r in histogram])
    tops = best_boundaries(lengths, counts, buckets)
    starts = [int(counts[lengths <= top].sum()) for top in [-1, *tops[:-1]]]

    top = F.element_at(F.filter(F.array(*[F.lit(t) for t in tops]), lambda t: t >= _rounded(F.col("_length"))), 1)
    facts = {t: (k, start, max(1, batch_tokens // max(1, t))) for k, (t, start) in enumerate(zip(tops, starts))}
    of = lambda i: F.create_map(*chain.from_iterable((F.lit(t), F.lit(x[i])) for t, x in facts.items()))[F.col("padded_length")]
    placed = with_places(sized.withColumn("padded_length", top.cast("long")), "padded_length", "doc_id")
    inside = F.col("place") - of(1)
    return placed.select(
        "doc_id", F.col("_length").alias("length"), of(0).alias("bucket"), "padded_length", F.floor(inside / of(2)).alias("batch"), (inside % of(2)).cast("int").alias("slot")
    )
