"""Phrases that hold together, mined by proposing from a sample and counting everything.

Which phrases are frequent is first guessed from a sample, at a lowered
threshold. One pass over all texts then counts the proposals and their border
exactly: the border are the phrases that were not proposed although both their
parts (all words but the last, all but the first) were. If a phrase of the
border turns out frequent, longer phrases built on it have not been counted
yet, so further passes count those until no new ones come up. The result is
exact, whatever the sample.

These passes count phrases by short keys, and tell the tasks what is proposed
as a bit table of fixed size. Phrases that share a key or a bit only make a pass
find more than it should: a last one counts what was found by its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.blocks import mix, pieces, prefix_hashes, staged, substring_hashes, text_bytes

MOST_WORDS = 4
NO_LANGUAGE = "und"
KEY_BITS = 40  # of a phrase's hash, for counting; fewer bits shuffle less and find more phrases in vain
TABLE_BITS = 25  # the bit table has 2^25 entries, or 4 MB
BLOCK_BYTES = 1 << 20  # texts counted at once; each byte takes about a hundred in memory
SCALE = 2_000_000

_TURN = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BORDER = np.zeros(256, bool)  # ends a piece of text; phrases never reach across
_BORDER[list(b".,;:!?\n\x0b\x0c\r")] = True
_BREAK = _BORDER.copy()
_BREAK[list(b" \t")] = True


def _listed(table: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    if table is None:
        return np.zeros(len(keys), bool)
    at = (keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return (table[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


@dataclass
class _Words:
    """The words of a block of texts: hashes that tell languages apart, the piece of text each is in, and where it stands."""

    hashes: np.ndarray
    part: np.ndarray
    lang: np.ndarray
    langs: pa.Array
    data: np.ndarray  # the block with one blank between words, so that a phrase is one stretch of bytes
    starts: np.ndarray
    ends: np.ndarray


def _words(piece: pa.RecordBatch) -> _Words:
    # A line end after each text keeps phrases inside it.
    texts = pc.fill_null(piece.column("text").cast(pa.large_binary()), b"")
    data, offsets = text_bytes(pc.binary_join_element_wise(texts, *(pa.scalar(end, pa.large_binary()) for end in (b"", b"\n"))))
    solid = ~_BREAK[data]
    edges = np.diff(solid.astype(np.int8), prepend=np.int8(0))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    part = np.cumsum(_BORDER[data], dtype=np.int32)[starts]
    langs = piece.column("lang").dictionary_encode()
    seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()], np.uint64)
    lang = langs.indices.to_numpy()[np.searchsorted(offsets, starts, side="right") - 1]
    data = _LOWER[data]
    hashes = mix(substring_hashes(prefix_hashes(data), starts, ends) ^ seeds[lang])
    kept = solid | (edges == -1)
    place = np.cumsum(kept, dtype=np.int64) - 1
    return _Words(hashes, part, lang, langs.dictionary, np.where(solid, data, np.uint8(32))[kept], place[starts], place[ends])


def _phrases(words: _Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size, the key of the phrase that starts at each word, and whether it stays within its piece of text."""
    keys = words.hashes
    for size in range(1, MOST_WORDS + 1):
        if size > 1:
            keys = mix(keys[:-1] * _TURN + words.hashes[size - 1 :])
        yield size, keys, words.part[: len(keys)] == words.part[size - 1 :]


def _key_counts(known: np.ndarray | None, counted: np.ndarray | None):
    """Counts phrases by key: those whose parts are both ``known`` but not both ``counted`` on before; without ``known``, all.

    The two lowest bits of a key tell the phrase's size, less one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", BLOCK_BYTES):
            was_known, was_counted = None, None
            for size, keys, wanted in _phrases(_words(piece)):
                if known is not None:
                    if size > 1:
                        wanted &= was_known[:-1] & was_known[1:] & ~(was_counted[:-1] & was_counted[1:])
                    elif counted is not None:
                        wanted[:] = False
                    was_known, was_counted = _listed(known, keys), _listed(counted, keys)
                found, n = np.unique(keys[wanted] >> np.uint64(64 - KEY_BITS) & ~np.uint64(3) | np.uint64(size - 1), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["key", "n"])

    return run


def _text_counts(wanted: np.ndarray):
    """Counts the phrases whose keys are in the bit table by their text; an empty phrase, of size 0, counts all words."""
    columns = ["lang", "phrase", "size", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", BLOCK_BYTES):
            words = _words(piece)
            n = np.bincount(words.lang, minlength=len(words.langs))
            yield pa.RecordBatch.from_arrays([words.langs, pa.array([""] * len(n)), pa.array([0] * len(n), pa.int32()), pa.array(n)], names=columns)
            for size, keys, inside in _phrases(words):
                at = np.flatnonzero(inside & _listed(wanted, keys))
                _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
                at = at[first]
                low, high = words.starts[at], words.ends[at + size - 1]
                bounds = np.concatenate(([0], np.cumsum(high - low)))
                text = words.data[np.repeat(low - bounds[:-1], high - low) + np.arange(bounds[-1])]
                phrase = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(text)]).cast(pa.string())
                sizes = pa.array(np.full(len(at), size, np.int32))
                yield pa.RecordBatch.from_arrays([words.langs.take(pa.array(words.lang[at])), phrase, sizes, pa.array(n)], names=columns)

    return run


def _frequent_keys(docs: DataFrame, least: float, known: np.ndarray | None = None, counted: np.ndarray | None = None) -> DataFrame:
    """(key) of the phrases that a pass over ``docs`` counts ``least`` times."""
    counts = docs.mapInArrow(_key_counts(known, counted), "key long, n long")
    return counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key")


def _bits(keys: DataFrame) -> np.ndarray:
    """The bit table of some keys; no more than the table's own size reaches the driver."""
    at = keys.select(F.shiftright("key", KEY_BITS - TABLE_BITS).alias("at"))
    rows = at.groupBy(F.shiftright("at", 6).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, int(at & 63)))").alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return table


def frequent_phrases(docs: DataFrame, least: int = 30, sample: float = 0.125) -> DataFrame:
    """(lang, phrase, size, n): every phrase of up to four words that occurs ``least`` times in its language.

    The empty phrase, of size 0, tells the number of words of the language.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    extensible = f"key & 3 < {MOST_WORDS - 1}"
    # Half of what a frequent phrase can expect in the sample: few fall below that by chance.
    known = _bits(_frequent_keys(texts.sample(sample, seed=5), max(2, least * sample / 2)).where(extensible))
    counted, found = None, np.zeros_like(known)
    while counted is None or (known != counted).any():
        keys = staged(_frequent_keys(texts, least, known, counted), "phrase-keys")
        found |= _bits(keys)
        known, counted = known | _bits(keys.where(extensible)), known
    # Different phrases can share a key or a bit, so the texts decide.
    counts = texts.mapInArrow(_text_counts(found), "lang string, phrase string, size int, n long")
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("size") == 0) | (F.col("n") >= least))


def _weakest_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its lowest score over all ways to cut it in two, and the counts l and r of that cut's parts."""
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumn("head", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(head) + 2)"))
    for part, name in (("head", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr(f"cast({SCALE} as decimal(38, 0)) * a div (l + r)")  # the product may pass 64 bits
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"), F.min("a").alias("a"))
    return weakest.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def _swallowed(phrases: DataFrame, percent: int) -> DataFrame:
    """The phrases (lang, phrase) that stand inside a longer one with at least ``percent`` of their count."""
    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(split(phrase, ' '), i, k), ' '))))"
    )
    longer = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("most"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("most").alias("most"))
    return phrases.join(longer, ["lang", "phrase"]).where(F.col("most") * 100 >= F.col("a") * percent).select("lang", "phrase")


def collocations(docs: DataFrame, least: int = 30, percent: int = 80, top: int = 2000) -> DataFrame:
    """The strongest phrases of two to four words per language.

    Texts are lower-cased (A-Z) and split at ``. , ; : ! ?`` and line ends;
    words are split at blanks and tabs. A phrase's score is two million times
    its count over the summed counts of its parts, for the cut where that is
    lowest. Phrases that mostly occur inside one longer phrase (``percent`` of
    their count) are left out. Returns lang, rank, phrase, a (its count), l and
    r (the counts of its parts), n (all words of the language) and score, the
    ``top`` ones of each language by score, count and then text.

    A null language counts as ``und``, a null text as empty. Repeated rows count
    each time; other columns are ignored. Without texts there are no rows.
    """
    counts = staged(frequent_phrases(docs, least), "frequent-phrases")
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")
    scored = _weakest_cut(phrases, counts).join(_swallowed(phrases, percent), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(counts.where("size = 0").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
