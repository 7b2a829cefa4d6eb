"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

A document's set is its distinct word shingles. Its sketch is filled in rounds:
round i throws every shingle into a hashed bin with a value that starts with i,
and each bin keeps its smallest value, so later rounds only fill bins that are
still empty; the rounds after the bin count address the bins one by one, so
every coordinate fills for any set. Two sketches agree in a coordinate with
the probability of the sets' Jaccard similarity. Runs of coordinates form band
keys; at a similarity of 0.8, two sets share none of 32 keys of 5 coordinates
once in 300,000 pairs.

Links are found without pairing up whole groups:

1. Documents with equal sets collapse to the smallest id.
2. In each band bucket, every member is paired with one hub, the member that
   meets the most others, and the pair's full sets are compared.
3. Where a bucket still holds several components, the members outside its
   largest one are compared with all others by sketch, in blocks of bounded
   size. Pairs that come near the threshold are compared by their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.blocks import mix, pieces, staged, text_bytes
from farebox.llm.components import connected_components
from farebox.llm.shingles import shingle_sets

BANDS, ROWS = 32, 5
FINE = 1024  # coordinates of the sketches that decide which pairs are worth an exact comparison
GROUP_BLOCK = 256
_EMPTY = np.uint64(2**64 - 1)


def sketches(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` values per set; sets must not be empty."""
    out = np.full(len(sets) * coordinates, _EMPTY, np.uint64)
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * coordinates):
        if not len(items):
            break
        h = mix(items + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        bins = ((h >> np.uint64(32)) * np.uint64(coordinates) >> np.uint64(32)).astype(np.int64) if turn < coordinates else turn - coordinates
        np.minimum.at(out, rows * coordinates + bins, (h & np.uint64(2**52 - 1)) | np.uint64(turn << 52))
        open_rows = (out.reshape(-1, coordinates) == _EMPTY).any(1)[rows]
        items, rows = items[open_rows], rows[open_rows]
    return out.reshape(-1, coordinates)


def _sketch_batches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            sets = shingle_sets(*text_bytes(piece.column("text")), words)
            sizes = np.array([len(s) for s in sets], np.int64)
            values = sketches([s for s in sets if len(s)], BANDS * ROWS)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(values), 1))
            for k in range(ROWS):
                keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + values[:, k::ROWS])
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(sizes),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(BANDS * (sizes > 0)))), pa.int32()), pa.array(keys.ravel().view(np.int64))),
                ],
                names=["doc_id", "n_shingles", "fingerprint", "keys"],
            )

    return run


def _fine_batches(words: int):
    """One byte of each coordinate of a finer sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            values = mix(sketches(shingle_sets(*text_bytes(piece.column("text")), words), FINE)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array([v.tobytes() for v in values], pa.binary())], names=["doc_id", "coords"])

    return run


def _compare_batches(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            ids, others = piece.column("doc_id"), piece.column("other")
            own = shingle_sets(*text_bytes(piece.column("text")), words)
            distinct, first, at = np.unique(others.to_numpy(), return_index=True, return_inverse=True)
            facing: list[np.ndarray] = []
            for part in pieces(iter([pa.RecordBatch.from_arrays([piece.column("other_text").take(pa.array(first))], names=["text"])]), "text"):
                facing += shingle_sets(*text_bytes(part.column("text")), words)
            shared = np.array([np.isin(a, facing[j], assume_unique=True, kind="sort").sum() for a, j in zip(own, at)], np.int64)
            total = np.array([len(a) + len(facing[j]) for a, j in zip(own, at)], np.int64) - shared
            keep = pa.array(100 * shared >= percent * total)
            yield pa.RecordBatch.from_arrays([ids.filter(keep), others.filter(keep)], names=["doc_id", "other"])

    return run


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (doc_id, other) whose full shingle sets reach the similarity."""
    both = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("other"), F.col("text").alias("other_text")), "other")
    return both.select("doc_id", "other", "text", "other_text").mapInArrow(_compare_batches(words, percent), "doc_id long, other long")


def _near_pairs(share: float):
    """Pairs whose sketches agree no less than five standard deviations below ``share``; an eighth of the coordinates goes first."""
    few = FINE // 8
    first, least = (share - 5 * (share * (1 - share) / n) ** 0.5 for n in (few, FINE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                members = batch.column("members")[row].values
                ids, comp, side = (members.field(k).to_numpy() for k in ("doc_id", "component", "side"))
                keys = np.array([x + x[:1] * (BANDS - len(x)) for x in members.field("keys").to_pylist()], np.int64)
                key = batch.column("key")[row].as_py()
                coords = np.frombuffer(b"".join(members.field("coords").to_pylist()), np.uint8).reshape(len(ids), -1)
                found = []
                for i in range(len(ids)):
                    rest = slice(i + 1, None)
                    near = (coords[rest, :few] == coords[i, :few]).mean(1) >= first
                    near &= comp[rest] != comp[i]
                    if batch.column("left")[row].as_py() != batch.column("right")[row].as_py():
                        near &= side[rest] != side[i]
                    at = i + 1 + np.flatnonzero(near)
                    at = at[(coords[at] == coords[i]).mean(1) >= least]
                    # A pair that shares several buckets counts in the one with the smallest key.
                    at = at[np.where(np.isin(keys[at], keys[i]), keys[at], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max) == key]
                    found.append(np.stack([np.full(len(at), ids[i]), ids[at]]))
                pairs = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.max(0)), pa.array(pairs.min(0))], names=["doc_id", "other"])

    return run


def _open_pairs(members: DataFrame, components: DataFrame, coords: DataFrame, share: float) -> DataFrame:
    """Pairs of documents of one bucket but different components whose sketches come near the threshold."""
    labelled = members.join(components.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    sizes = labelled.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("same"))
    buckets = sizes.groupBy("key").agg(F.sum("n").alias("n"), F.sum("same").alias("same"), F.max(F.struct("n", "component")).alias("most"))
    # Buckets with equal members need one look; the members of the largest component have been linked with each other.
    buckets = buckets.where("n > most.n").groupBy("n", "same").agg(F.min(F.struct("key", "most")).alias("first"))
    blocks = [F.ceil(x / GROUP_BLOCK).cast("int").alias(name) for x, name in ((F.col("n") - F.col("first.most.n"), "few_blocks"), (F.col("first.most.n"), "most_blocks"))]
    opened = labelled.select("key", "doc_id", "component").join(buckets.select("first.key", F.col("first.most.component").alias("largest"), *blocks), "key")
    keys = opened.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))  # one per band at most
    linked = F.col("component") == F.col("largest")
    dealt = (
        opened.join(keys.join(coords, "doc_id"), "doc_id")
        .withColumn("side", F.when(linked, F.expr("few_blocks + pmod(xxhash64(doc_id), most_blocks)")).otherwise(F.expr("pmod(xxhash64(doc_id), few_blocks)")).cast("int"))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.when(linked, F.col("few_blocks") - 1).otherwise(F.col("few_blocks") + F.col("most_blocks") - 1))))
    )
    grouped = dealt.groupBy("key", F.least("side", "facing").alias("left"), F.greatest("side", "facing").alias("right")).agg(
        F.collect_list(F.struct("doc_id", "component", "side", "keys", "coords")).alias("members")
    )
    return grouped.select("key", "left", "right", "members").mapInArrow(_near_pairs(share), "doc_id long, other long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles (the set's size), component_id (the smallest
    doc_id reachable over links) and kept (whether that is the document
    itself), one row per row of ``docs``, whose other columns are ignored. A
    text with fewer than ``words`` words is one shingle. Null, empty and blank
    texts have an empty set and are linked with nothing. Rows that repeat a
    doc_id have equal results; ``without_near_duplicates`` lets one of them through.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = staged(docs.mapInArrow(_sketch_batches(words), "doc_id long, n_shingles long, fingerprint binary, keys array<long>"), "sketches")
    first = sketched.where("n_shingles > 0").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = sketched.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    members = distinct.select("doc_id", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = staged(members.join(shared, "key"), "buckets")
    texts = staged(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "candidates")

    met = members.join(members.groupBy("doc_id").agg(F.sum("n").alias("meets")), "doc_id")
    hubs = met.groupBy("key").agg(F.max(F.struct("meets", (-F.col("doc_id")).alias("id"))).alias("hub")).select("key", (-F.col("hub.id")).alias("other"))
    pairs = members.join(hubs, "key").where("doc_id != other").select("doc_id", "other").distinct()
    links = staged(_verified(pairs, texts, words, percent), "links")
    components = connected_components(links)

    coords = texts.mapInArrow(_fine_batches(words), "doc_id long, coords binary")
    more = _verified(_open_pairs(members, components, coords, percent / 100), texts, words, percent)
    components = connected_components(components.select("node", "component").union(more))

    result = sketched.select("doc_id", "n_shingles", "fingerprint").join(first, "fingerprint", "left")
    result = result.join(components.select(F.col("node").alias("first_id"), "component"), "first_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` per group of near duplicates, that with the smallest doc_id.

    Rows that repeat a doc_id and its text count once, with the smallest values
    in the other columns. Different texts under one doc_id are documents of
    their own, and so are texts without an id; where they are near duplicates
    of others, the first text of each id goes before them.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    version = F.xxhash64("doc_id", "text")
    row = F.col("doc_id").cast("long")
    if not docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        docs = docs.groupBy("doc_id", "text").agg(F.min(F.struct(F.lit(0), *others)).alias("_rest")).select("doc_id", "text", *[F.col("_rest")[c].alias(c) for c in others])
        first = docs.groupBy("doc_id").agg(F.min(version).alias("_first")).where("doc_id IS NOT NULL")
        docs = staged(docs.join(first, "doc_id", "left"), "versions")
        # Rows beyond the first of their id get numbers above all ids.
        row = F.when(F.col("_first") == version, row).otherwise(version.bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62))
    docs = docs.withColumn("_row", row)
    copies = near_duplicates(docs.select(F.col("_row").alias("doc_id"), "text"), words, percent).where("NOT kept").select(F.col("doc_id").alias("_row"))
    return docs.join(copies, "_row", "left_anti").select("doc_id", "text", *others)
